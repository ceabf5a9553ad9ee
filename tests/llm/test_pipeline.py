"""Each stage of the corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Plain documents, invented insults, copies, a quoted question and personal data, with odd rows."""
    rng, folder = random.Random(7), str(tmp_path_factory.mktemp("corpus"))
    plain = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ank", "elm", "ist", "orn", "ule", "ave")]
    texts = [" ".join(rng.choices(plain, k=60)) for _ in range(120)]
    rude = [" ".join(rng.choices(plain, k=20) + ["grumblewit", "snarkfool"] * 3) for _ in range(60)]
    question = " ".join(f"q{i}" for i in range(20))
    odd = [texts[0], texts[1] + " more", f"{texts[2]} {question}", "so what", "Mail mrs.keller@mail.example now", "", None]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts + rude + odd)]
    spark.createDataFrame([*rows, rows[3]], COLUMNS).coalesce(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 120)) for i in range(0, 180, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, question), (1, "so what")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents(spark, corpus):
    docs, stages = spark.read.parquet(f"{corpus}/documents.parquet"), dict(corpus_pipeline.STAGES)

    def ids(df):
        assert df.columns == docs.columns
        return sorted(r.doc_id for r in df.collect())

    every = ids(docs)
    assert ids(stages["toxicity"](spark, docs, corpus)) == [i for i in every if not 120 <= i < 180]
    # 180 and 181 copy the first two documents, and document 3 is there twice.
    assert ids(stages["near_duplicates"](spark, docs, corpus)) == [i for i in range(187) if i not in (180, 181)]
    assert ids(stages["decontamination"](spark, docs, corpus)) == [i for i in every if i != 182]
    private = stages["personal_data"](spark, docs, corpus)
    assert ids(private) == every
    changed = {r.doc_id: r for r in private.collect()}[184]
    assert "keller" not in changed.text and "@" in changed.text and changed.n_chars == len(changed.text)


def test_stages_take_an_empty_table(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, corpus).count() == 0, name
