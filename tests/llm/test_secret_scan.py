"""Secret scanning against Python's own search, on made-up texts and made-up secrets."""

import hashlib
import random
import re

from tablemill.llm import secret_scan
from tablemill.llm.secret_scan import find_secrets, mask_secrets, trigram_query

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def expected(text):
    spans = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for found in re.finditer(pattern, text or ""):
            size = len(found[1]) if kind == "assign" else len(found[0])
            if size >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                spans.append((found.start(), place, found.end(), kind))
    return sorted(spans)


def made_up_texts():
    rng = random.Random(4)
    pieces = ["password", "PassWd", "secret", "TOKEN", "api_key", "apikey", "=", ":", " ", "'", '"', "é😀", "AKIA",
              "AKIA" + "Q7" * 9, "0af3" * 7, "abcdef", "x9/_.", "\n", "deadbeef", "K", "ghp_" + "a1B2" * 10]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(600)]
    return [None, "", "token=abc", "token = abcdef", "token=" + "a" * 50_000, "word " * 20_000 + "secret: hunter22"] + texts


def test_base_spans_equal_a_direct_search(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, spans string, rules int").repartition(4)
    for row in find_secrets(frame).collect():
        base = [tuple(span) for span in row.spans if span.kind in PATTERNS]
        assert base == expected(texts[row.doc_id]), texts[row.doc_id]


def test_query_digest_and_empty_table(spark, scratch_dir):
    frame = spark.createDataFrame([(1, "token=abcdef " + "0123456789abcdef" * 2), (None, "secret=abcdef1"), (2, None)],
                                  "doc_id long, text string")
    frame.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in secret_scan.document_secrets(spark, scratch_dir).collect()}
    assert rows[1].spans == "assign:0:12,hex:13:45" and rows[None].n_assign == 1
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_secrets(frame.limit(0)).count() == 0


def test_only_candidates_are_shuffled(spark, scratch_dir):
    texts = [(k, "a clean text" if k % 50 else "secret: hunter22") for k in range(4000)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = secret_scan.document_secrets(spark, scratch_dir)
    assert found.where("n_assign = 1").count() == 80 and found.count() == 4000
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    unmatched = plan[plan.index("LeftAnti"):]
    assert "LeftOuter" not in unmatched and "LeftSemi" in plan[plan.index("LeftOuter"):plan.index("LeftAnti")]


def test_repeated_and_null_ids_keep_all_their_rows(spark):
    rows = [(1, "token=abcdef"), (1, "token=abcdef"), (1, "clean"), (None, "secret=abcdef1"), (None, "clean"), (2, None), (3, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_secrets(frame)
    assert found.columns == ["doc_id", "text", "spans"]
    assert sorted((str(r.doc_id), str(r.text), len(r.spans)) for r in found.collect()) == sorted(
        (str(number), str(text), int("=" in (text or ""))) for number, text in rows)


def test_masking(spark):
    frame = spark.createDataFrame([(1, "é token=abcdef, then secret: ghijkl!", 36), (2, "clean", 5), (3, None, None)],
                                  "doc_id long, text string, n_chars long")
    rows = {r.doc_id: (r.text, r.n_chars) for r in mask_secrets(frame).collect()}
    assert rows == {1: ("é [secret], then [secret]!", 26), 2: ("clean", 5), 3: (None, None)}


def test_rules_without_mandatory_trigrams_scan_all_texts():
    assert trigram_query(r"[0-9a-f]{24,}") == []
    assert {"aki", "kia"} in trigram_query(r"AKIA[A-Z0-9]{16,}")
    assert {"api", "key"} in trigram_query(PATTERNS["assign"])
