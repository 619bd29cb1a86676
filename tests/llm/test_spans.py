"""Secrets and personal data against plain Python searches."""

import hashlib
import re

import pytest

from sparkrec.llm import queries
from sparkrec.llm.personal_data import find_personal_data
from sparkrec.llm.secret_scan import Rule, find_secrets, trigram_query

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def digits(s):
    return re.sub("[^0-9]", "", s)


SECRETS = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (
        re.compile(r"[0-9]([\x20-]?[0-9])+"),
        lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])),
    ),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 9 <= len(digits(m[0])) <= 15),
}

# All values below are made up for the test.
TEXTS = [
    None,
    "",
    " ",
    "🎉é password: hunter22x, PASSWORD='abc' secret=token=abcdef Token \t: no",
    "password: token:abcdefgh secret==x api_key=\"zz.zz/zz\" apikey : 123456",
    "AKIA" + "A1" * 8 + " AKIA123 AKIAAKIA" + "B" * 16 + " " + "0123456789abcdef" * 2 + "g" + "a" * 23,
    "passwſord=abcdefgh toKen=abcdefgh",
    "a@b.com_x@c.com a@b..com @x.y a@b.c.d-e. x+y%z@q-1.org🎉mail",
    "1.2.3.4.5.6.7.8 300.1.1.1.1 001.002.003.004 1.2.3 0000255.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111-5 411111111111 1111  4111 1111 1111 1111",
    "+1 (555) 123-4567 ++49 30 1234567- +12 +1234567890123456 +1-2-3-4-5-6-7-8-9",
    "iban GB82 WEST 1234 5698 7654 32, DE89370400440532013000 DE89370400440532013001",
    "DE89370400440532013000 BIC COBADEFFXXX, GB82 WEST 1234 5698 7654 32 USD NO93 8601 1117 947 12 May",
    "github ghp_" + "a1B2" * 9 + " ghx_" + "a1B2" * 9 + " gho_short\n-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----BEGIN PRIVATE KEY-----",
    "7" * 30000 + " " + "a." * 9000 + "@" + "b." * 9000 + "c " + "1-" * 9000 + "1",
]


def expected(text, kinds):
    text = text or ""
    found = [
        (m.start(), place, m.end(), kind)
        for place, (kind, (pattern, keep)) in enumerate(kinds.items())
        for m in pattern.finditer(text)
        if keep(m)
    ]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def table_texts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()
    return [r.text for r in rows]


@pytest.mark.parametrize("find, kinds", [(find_secrets, SECRETS), (find_personal_data, PERSONAL)])
def test_spans_equal_plain_search(spark, sf001, find, kinds):
    texts = TEXTS + table_texts(spark, sf001)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rules string")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans if s.kind in kinds] for r in find(docs).collect()}
    assert len(got) == len(texts)
    place = list(kinds)
    for i, text in enumerate(texts):
        assert sorted(got[i], key=lambda s: (s[1], place.index(s[0]))) == expected(text, kinds), text and text[:80]


def test_report_digests(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    for query, kinds in ((queries.secrets, SECRETS), (queries.personal_data_spans, PERSONAL)):
        rows = query(spark, sf001).collect()
        assert len(rows) == len(texts)
        for row in rows:
            spans = expected(texts[row.doc_id], kinds)
            written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
            assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
            assert [row[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
            assert set(filter(None, written.split(","))) <= set(row.spans.split(","))


def test_checksum_and_context_decide(spark):
    docs = spark.createDataFrame([(1, TEXTS[11]), (2, "GB82WEST12345698765432")], "doc_id long, text string")
    spans = {r.doc_id: [s for s in r.spans if s.kind == "iban"] for r in find_personal_data(docs).collect()}
    assert [TEXTS[11][s.start : s.stop] for s in spans[1]] == ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    assert spans[1][0].score > spans[2][0].score


def test_account_numbers_end_at_their_length(spark):
    """Whatever capitals or numbers stand behind them."""
    docs = spark.createDataFrame([(1, TEXTS[12])], "doc_id long, text string")
    spans = [s for s in find_personal_data(docs).first().spans if s.kind == "iban"]
    numbers = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    assert [TEXTS[12][s.start : s.stop] for s in spans] == numbers


def test_keys_of_code_hosts_and_private_keys(spark):
    docs = spark.createDataFrame([(1, TEXTS[13]), (2, "ghp_ BEGIN PRIVATE KEY-----")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, TEXTS[13][s.start : s.stop]) for s in r.spans] for r in find_secrets(docs).collect()}
    assert found[1] == [
        ("github", "ghp_" + "a1B2" * 9),
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----"),
        ("private_key", "-----BEGIN PRIVATE KEY-----"),
    ]
    assert found[2] == []


def test_search_moves_no_text(spark, sf001):
    """Texts stay where they are read; only ids and marks are exchanged."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = find_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_trigram_queries():
    assert trigram_query("api_?key") == [
        [frozenset({"api", "pik", "ike", "key"}), frozenset({"api", "pi_", "i_k", "_ke", "key"})]
    ]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("(?:ab)+xyz[0-9]*(QRS)") == [[frozenset({"xyz"})], [frozenset({"qrs"})]]


def test_documents_without_id_and_no_documents(spark):
    docs = spark.createDataFrame([(None, "secret=abcdefgh"), (None, "x")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in find_secrets(docs).collect()) == [0, 1]
    assert find_secrets(docs.limit(0)).count() == 0
    assert find_secrets(docs, rules=[Rule("any", "[a-z]+")]).count() == 2
