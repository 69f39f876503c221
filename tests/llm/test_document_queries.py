"""Text queries against plain Python over the same stored documents."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

from seatplan.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ.get('TEST_DATA_DIR') or pytest.skip('TEST_DATA_DIR is not set')}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def plain_secrets(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_plain_secrets_of_all_documents(spark, folder, texts):
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = plain_secrets(text)
        spans = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [
            sum(f[3] == kind for f in found) for kind in ("assign", "access", "hex")]
        assert set(spans) <= set(got[i].spans.split(","))


def test_counts_of_the_quality_rules(spark, folder, texts):
    got = {r.doc_id: r for r in queries.document_quality_rules(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words, places, repeated = WORD.findall(text), {}, set()
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at:at + 3]), []).append(at)
        for starts in places.values():
            if len(starts) > 1:
                repeated.update(at + k for at in starts for k in range(3))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_toxicity_holds_a_fifth_out(spark, folder, texts):
    got = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id for r in got} == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
