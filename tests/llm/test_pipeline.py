"""All stages of the corpus pipeline over a small table, with odd rows added."""

import corpus_pipeline
from pyspark.sql import functions as F

from tidemark.llm import subwords


def test_stages_keep_what_they_should(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("_spans", F.lit("own"))
    good = docs.join(spark.read.parquet(f"{source}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    text = good.orderBy(F.desc("n_chars")).first().text
    leak = spark.read.parquet(f"{source}/benchmark.parquet").orderBy("item_id").first().text
    # The key is made up for this test.
    added = [(-1, text), (-2, text), (-3, f"{text} {leak}"), (-4, f"{text[::2]} password = xK9vQ7zJw2pLm4T"), (-5, None), (-6, "")]
    docs = docs.unionByName(spark.createDataFrame(added, "doc_id long, text string"), allowMissingColumns=True)
    kept = {}
    for name, step in corpus_pipeline.STAGES:
        out = f"{tmp_path}/{name}"
        before = docs
        step(spark, docs, source).write.parquet(out)
        docs = spark.read.parquet(out)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "encoding":
            assert docs.columns == before.columns
            assert docs.where("doc_id > 0 and not _spans <=> 'own'").isEmpty()
    assert {-1, -2} <= kept["quality"] and len(kept["near duplicates"] & {-1, -2}) <= 1
    assert -3 not in kept["benchmark leaks"]
    assert kept["benchmark leaks"] == kept["secrets"] == kept["encoding"]
    assert docs.where(subwords.decode("pieces", subwords.read_model()).contains("xK9vQ7zJw2pLm4T")).isEmpty()


def test_only_rows_that_share_an_id_are_compared_in_full(spark, monkeypatch):
    one, two = ("some words that stand here only for this test", "other words of another text that has no copy at all")
    rows = [(1, one, 1), (2, one, 2), (3, two, 3), (3, two, 4), (4, "a text", 5), (4, "not the same", 6), (5, None, 7),
            (None, "no id", 8), (None, "no id", 9), (6, "", 10)]
    docs, compared = spark.createDataFrame(rows, "doc_id long, text string, copy int"), []  # one clashing name
    own = type(docs).dropDuplicates
    monkeypatch.setattr(type(docs), "dropDuplicates", lambda self, by=None: (
        compared.append(self.count()) if by == ["doc_id", "text"] else None, own(self, by))[1])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, one), (3, two), (4, "a text"), (4, "not the same"), (5, ""), (0, "no id"), (6, "")])
    assert compared == [6]
