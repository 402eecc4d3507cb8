"""Multi-stage jobs: models per horizon, upserts, sliding windows, back-tests, resumable runs."""
