"""Every stage of the corpus pipeline on documents with missing and repeated ids. All texts and passwords are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, copy string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def plain(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(6)) for _ in range(words))


@pytest.fixture(scope="module", params=["stored", "computed"])
def run(spark, tmp_path_factory, request):
    """Runs one stage on rows read from Parquet files, or on rows that stand in no file."""
    tables = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(100, 500)], "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    def stage(function, rows):
        docs = spark.createDataFrame([(i, text, "en", "web", len(text or ""), "r", "c") for i, text in rows], SCHEMA)
        if request.param == "stored":
            path = str(tmp_path_factory.mktemp("docs") / "docs")
            docs.repartition(3).write.parquet(path)
            docs = spark.read.parquet(path)
        out = function(spark, docs, tables)
        assert out.columns == docs.columns
        return out.collect()

    return stage


def texts(rows):
    return Counter((r.doc_id, r.text) for r in rows)


def insulting(seed):
    rng = random.Random(seed)
    words = plain(seed, rng.randint(10, 200)).split()
    for _ in range(2 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(["idiot", "SCUM", "worthless,", "clown"]))
    return " ".join(words)


def test_toxic_rows_go_and_others_with_their_id_stay(run):
    known = [(k, insulting(k) if k % 5 == 0 else plain(k, 10 + k % 190)) for k in range(100, 500)]
    clean = [(None, plain(1)), (7, plain(2)), (7, plain(3))]
    found = texts(run(pipeline.drop_toxic, [*known, *clean, (None, insulting(4)), (7, insulting(5))]))
    assert found == Counter([*clean, *(row for row in known if row[0] % 5)])


def test_one_of_each_group_of_copies_stays(run):
    rows = [(5, plain(1)), (5, plain(1)), (None, plain(1)), (None, plain(2)), (None, plain(2)), (5, plain(3)), (9, plain(4)), (3, plain(4))]
    assert texts(run(pipeline.drop_near_copies, rows)) == Counter([(5, plain(1)), (None, plain(2)), (5, plain(3)), (3, plain(4))])


def test_only_rows_with_a_benchmark_passage_go(run):
    clean = [(None, plain(1)), (4, plain(2)), (4, plain(2))]
    assert texts(run(pipeline.drop_benchmark_passages, [*clean, (None, f"so {PASSAGE} end"), (4, f"so {PASSAGE} end")])) == Counter(clean)


def test_every_row_gets_its_own_masks(run):
    secret = "password=abcdefabcdefabcdef"
    rows = [(None, f"a {secret} b"), (6, f"{secret} and more"), (6, "a plain text that has no secret"), (None, "plain")]
    found = texts(run(pipeline.mask_secrets, rows))
    assert found == Counter((i, text.replace(secret, "[secret]")) for i, text in rows)


def test_the_mix_takes_every_row_at_most_twice(run):
    rows = [(None, plain(k)) for k in range(20)] + [(8, plain(k)) for k in range(20, 40)]
    found = run(pipeline.mix, rows)
    assert len(found) == 60 and set(texts(found)) == set(rows)
    assert max(Counter((r.text, r.copy) for r in found).values()) == 1


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_missing_and_very_long_texts(run, name, stage):
    assert run(stage, []) == []
    rows = [(1, None), (2, ""), (3, plain(3, 200_000)), (4, plain(4))]
    found = set(texts(run(stage, rows)))
    if name == "near duplicates":
        assert found == {rows[0], *rows[2:]}
    elif name != "source mix":
        assert found == set(rows)
    else:
        assert rows[2] in found and found <= set(rows)
