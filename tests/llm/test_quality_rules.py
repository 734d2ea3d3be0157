import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lapse.llm.quality_rules import RULES, first_failed, judge_quality, order_rules, text_statistics


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_brute_force(spark):
    rng = random.Random(4)
    parts = ["a", "b", "ü#", "😀", "c|d", " ", "long"]
    gaps = [" ", " ", "  ", "\n", "\t", "\x0b", "\n\n"]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "x " * 30), (4, "x " * 30), (None, "a b"), (5, "word " * 100_000)]
    for i in range(10, 150):
        n = rng.randint(1, 60)
        rows.append((i, "".join(rng.choice(parts) + rng.choice(gaps) for _ in range(n))))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, words int, kept string")
    got = judge_quality(docs).collect()
    expected = Counter((i, *statistics(t)) for i, t in rows)
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = Counter(tuple(r[c] for c in names) for r in got)
    assert [*(found - expected)][:5] == [*(expected - found)][:5] == []
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed and r.failed_rule is None)
    assert judge_quality(docs.limit(0)).count() == 0


def test_order_changes_no_verdict(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    table = text_statistics(docs).cache()
    order = order_rules(table, RULES)
    assert all(order_rules(table.repartition(n), RULES) == order for n in (1, 5))
    assert sorted(order) == sorted(RULES)
    verdicts = [
        {r[0] for r in table.where(first_failed(RULES, o).isNull()).select("doc_id").collect()}
        for o in (order, order[::-1])
    ]
    assert verdicts[0] == verdicts[1]


def test_keeps_documents_of_good_quality(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    judged = judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
    labels = spark.read.parquet(f"{root}/labels.parquet")
    known = judged.join(labels, "doc_id").where("not base_failed").groupBy("quality")
    share = {r.quality: r.share for r in known.agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.2
