"""Credentials and archives against plain versions, and the whole pipeline. All texts and keys are made up for the tests."""

import base64
import hashlib
import random
import re

import corpus_pipeline
from skyops.llm import bpe, credentials, jobs, warc
from skyops.session import fresh_path

NAMED = r"""["']?\x20*[:=]\x20*["']?"""
KINDS = {  # pattern, the group that must be long enough, and how long
    "assign": (r"(?i:password|passwd|secret|token|api_?key)" + NAMED + r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "login": (r"(?<!\w)(?i:username|user|login|client_?id|account)" + NAMED + r"([A-Za-z0-9@_.-]+)", 1, 3),
    "bare": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"""(?<!\w)https?://[^\s"'<>]+""", 0, 10),
}


def plain_spans(text, scope):
    """All parts of a text, weak ones only if some part that completes them is near."""
    found = [(m.start(), rank, m.end()) for rank, (pattern, group, least) in enumerate(KINDS.values())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    names = list(KINDS)

    def near(part, *kinds):
        return any(names[p[1]] in kinds and max(p[0] - part[2], part[0] - p[2]) <= scope for p in found if p != part)

    def complete(part):
        secret, identifier = near(part, "assign", "hex", "bare"), near(part, "access", "login")
        return {"login": secret, "bare": identifier, "endpoint": secret and identifier}.get(names[part[1]], True)

    return [(names[rank], start, end) for start, rank, end in sorted(found) if complete((start, rank, end))]


def test_credentials_equal_a_plain_search(spark):
    rng = random.Random(8)
    pieces = ["password", "Token", "API_KEY", "apikey", "secret", "=", ": ", "'", '"', " ", "\n", "é", "😀", "AKIA", "ABCDEFGH12345678", "QQ",
              "0a1b2c3d4e5f", "ffff", "user=", "login: ", "bob", "x", "Ab1/" * 10, "https://db.example/x", "lorem ipsum " * 12]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(1500)] + [None, "", "token=abcdef " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in credentials.credentials_report(docs).collect()}
    written = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    weak = 0
    for i, text in enumerate(texts):
        spans = plain_spans(text, credentials.SCOPE)
        base = [s for s in spans if s[0] in ("assign", "access", "hex")]
        weak += len(spans) - len(base)
        assert got[i]["spans"] == written(spans), text
        assert got[i]["base_sha256"] == hashlib.sha256(written(base).encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s[0] == k for s in base) for k in ("assign", "access", "hex")]
    assert weak > 100
    assert credentials.credentials_report(docs.limit(0)).count() == 0


def test_archives_tell_first_pages_from_revisits(spark):
    rng = random.Random(4)
    pages = [(i, f"http://h{i % 7}.example/{i}", rng.choice([None, "", "a", "é" * 40, "b" * 3000, f"own {i}"])) for i in rng.sample(range(5000), 400)]
    folder = fresh_path(spark, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5), folder, file_bytes=2000)
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault((html or "").encode(), i)
    want = {(i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first[data] == i else "revisit",
             None if first[data] == i else first[data]) for i, data in ((i, (html or "").encode()) for i, _, html in pages)}
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
           for r in warc.read_archive(spark, folder, payloads=False).collect()]
    assert len(got) == len(pages) and set(got) == want
    none = fresh_path(spark, "archive")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), none)
    assert warc.read_archive(spark, none).count() == 0


def test_the_pipeline_keeps_clean_documents_and_mends_the_others(spark):
    rng = random.Random(6)
    mild, harsh = [f"word{c}" for c in "abcdefghijklmnopqrst"], ["nastyone", "nastytwo", "vile"]
    texts = {i: " ".join(rng.choices(mild, k=40) + (rng.choices(harsh, k=3) if i % 6 == 0 else [])) for i in range(1, 901)}
    toxic = {i for i in texts if i % 6 == 0}
    copies = {i + 1000: texts[i] + " end" for i in texts if i % 10 == 1}
    leaks = {i + 2000: " ".join(rng.choices(mild, k=30)) + " password=hunter22x" for i in range(20)}
    rows = [(i, t, "en", "small" if i % 50 == 5 else "large", len(t)) for i, t in {**texts, **copies, **leaks}.items()]
    folder = fresh_path(spark, "input")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    encoded = corpus_pipeline.run(spark, folder)
    got = {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode(encoded, jobs.ranks_file()).collect()}
    missed = toxic & got.keys()
    assert len(missed) <= 0.02 * len(toxic)
    assert {i: t for i, t in got.items() if i not in missed} == {
        **{i: t for i, t in texts.items() if i not in toxic},
        **{i: t.replace("password=hunter22x", "[redacted]") for i, t in leaks.items()}}
