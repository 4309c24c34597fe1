"""Each stage of the corpus pipeline on small tables, whatever other columns these have.  All texts and keys are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtally.llm.minhash_dedup import one_per_group
from adtally.llm.mixing import mix_sources, mixed_documents, share_targets
from adtally.llm.nearest import nearest_neighbours
from adtally.llm.secret_scan import mask_secrets

CLASHES = ("copies", "single", "row", "rows", "times", "size", "stays", "mix_id", "stay_key", "text_key", "n", "place", "target", "group_key")
SECRET = "password=hunter2Hunter3"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Prose of four sources; every fifth text is toxic, every seventh holds a secret, and text i + 200 is near text i."""
    rng = random.Random(11)
    plain = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choices(plain, k=rng.randint(60, 120)) + (["vile", "grim"] if i % 5 == 0 else [])
                      + ([SECRET] if i % 7 == 0 else [])) for i in range(200)]
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    rows += [(i + 200, t + " end", "en", f"s{i % 4}", len(t) + 4) for i, t in enumerate(texts[:60])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_stages_take_any_column_name(spark, tables):
    docs = tables[1]
    wide = docs.select("*", *(F.lit(i).alias(name) for i, name in enumerate(CLASHES)))
    for stage in (one_per_group, mixed_documents, mask_secrets):
        result = stage(wide)
        assert result.columns == wide.columns
        assert Counter(r.doc_id for r in result.collect()) == Counter(r.doc_id for r in stage(docs).collect())
        assert result.where("copies <> 0 or group_key <> 13").count() == 0


def test_stages_do_their_work_in_turn(spark, tables):
    folder, docs = tables
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder).cache()
    ids = {r.doc_id for r in clean.collect()}
    assert np.mean([(i in ids) == (i % 5 != 0) for i in range(200)]) > 0.97
    single = stages["near_duplicates"](spark, clean, folder).cache()
    assert {r.doc_id for r in single.collect()} == {i for i in ids if i < 200 or i - 200 not in ids}
    masked = stages["secrets"](spark, single, folder).cache()
    assert masked.count() == single.count() and masked.where(F.col("text").contains("hunter2")).count() == 0
    assert masked.where("text like '%[SECRET]%' and n_chars = length(text)").count() == len([r for r in single.collect() if SECRET in r.text])
    mixed = stages["source_mix"](spark, masked, folder)
    assert mixed.columns == docs.columns
    taken = Counter(r.doc_id for r in mixed.collect())
    assert taken == Counter({r.doc_id: r.copies for r in mix_sources(masked).collect() if r.copies})


def test_whole_run_packs_what_the_stages_keep(spark, tables):
    pieces = corpus_pipeline.run(spark, tables[0])
    kept = {r.doc_id for r in pieces.collect()}
    assert len(kept) > 100 and np.mean([i % 5 != 0 for i in kept if i < 200]) > 0.97


def test_targets_follow_the_weights():
    import pandas as pd

    sizes = [1000, 300, 5000, 200, 10]
    table = pd.DataFrame({"source_size": sizes})
    want, free, left = [0.0] * 5, set(range(5)), 1.5 * sum(sizes)
    weights = [5, 2, 1, 5, 2]
    while True:
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        over = {i for i in free if share[i] > 2 * sizes[i]}
        if not over:
            break
        for i in over:
            want[i] = 2 * sizes[i]
        free, left = free - over, 1.5 * sum(sizes) - sum(want[i] for i in range(5) if i not in free - over)
    want = [share[i] if i in free else want[i] for i in range(5)]
    assert share_targets(table, 1.5, 2).tolist() == pytest.approx(want)


def test_far_off_queries_get_all_neighbours(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((4000, 16))
    data[:6] = 60 + 0.01 * rng.standard_normal((6, 16))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).groupBy("query_id").count().collect()
    assert len(got) == 80 and all(r["count"] == 10 for r in got)
