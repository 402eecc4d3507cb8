"""Text jobs for building language-model training corpora from documents, chats and embeddings."""
