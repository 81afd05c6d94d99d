"""All columns of the document jobs against plain Python, on the smallest tables and the odd ones."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest

from stayflow.llm import contamination, language, secrets, shards, tokens, toxicity

BLANK, ALNUM = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(tables):
    return dict(duckdb.sql(f"SELECT doc_id, text FROM '{tables}/documents.parquet'").fetchall())


def test_tokens(spark, tables, texts):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokens.default_vocabulary())
    want = set()
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.add((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False))))
    found = tokens.document_tokens_job(spark, tables).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_secrets(spark, tables, texts):
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text or "") if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans))
        want[i] = (*(sum(k == kind for _, k, _ in spans) for kind in range(3)), sha(listed))
    found = secrets.document_secrets_job(spark, tables).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found} == want and len(found) == len(want)


def test_contamination(spark, tables, texts):
    windows, want = {}, {}
    for item, text in duckdb.sql(f"SELECT item_id, text FROM '{tables}/benchmark.parquet'").fetchall():
        words = re.findall(ALNUM, lower(text))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(item))
    widths = {len(w) for w in windows}
    for i, text in texts.items():
        words, hit, items = re.findall(ALNUM, lower(text)), set(), set()
        for width in widths:
            for k in range(len(words) - width + 1):
                if found := windows.get(tuple(words[k : k + width])):
                    hit.update(range(k, k + width))
                    items |= found
        want[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    found = contamination.contaminated_documents_job(spark, tables).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == want


def test_shards(spark, tables, texts):
    found = shards.document_shards_job(spark, tables).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in range(16):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)} and {r.shard for r in found} == set(range(16))


def test_held_out_documents(spark, tables, texts):
    remainder = lambda i, n: zlib.crc32(str(i).encode()) % n
    toxic = {r.doc_id: r for r in toxicity.document_toxicity_job(spark, tables).collect()}
    assert {i: r.held_out for i, r in toxic.items()} == {i: remainder(i, 5) == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in toxic.values())
    found = {r.doc_id: r for r in language.document_languages_job(spark, tables).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: remainder(i, 4) == 2 for i in texts}
    assert all((found[i].lang_pred == "und") == (not any(map(str.isalpha, t or ""))) for i, t in texts.items())
