"""All personal data in these texts is made up for the tests."""

import hashlib
import re

import pyarrow as pa
from corpus import SCHEMA, documents, made_texts

from strata.llm.personal import find_spans, luhn, mask_personal_data, mod97, personal_data

TEXTS = [
    "Write to a.b+c@mail.example.com, x@y, @z.org or me@x-1.y.z. and q@r.s@t.u",
    "ip 1.2.3.4 and 300.1.1.1, 1.2.3.4.5.6.7.8, 0001.02.3.255 then 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 and 12345678901234567890123",
    "call +1 (415) 555-0100 or +44 20 7946 0958, +12, +1 2 3",
    "account GB82 WEST 1234 5698 7654 32 not GB83 WEST 1234 5698 7654 32",
    "social security 123-45-6789; order 123-45-6789" + " " * 60 + "part 123-45-6780",
    "é ü 10.0.0.1 ñ a@b.co", "1" * 5000 + ".1.1.1 " + "a" * 60000 + " @ " + "b" * 60000,
]
BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(re.sub(r"\D", "", s)) <= 19 and luhn(re.sub(r"\D", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub(r"\D", "", s)) <= 15),
}


def expected(text):
    spans = [(m.start(), k, m.end(), name) for k, (name, (pattern, valid)) in enumerate(BASE.items())
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [f"{name}:{start}:{end}" for start, _, end, name in sorted(spans)]


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


def test_base_spans_match_plain_patterns(spark):
    texts = [*TEXTS[:-1], *made_texts()]
    rows = {r["doc_id"]: r for r in personal_data(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = expected(text)
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in BASE] == [sum(s.startswith(k + ":") for s in want) for k in BASE]
        assert set(want) <= set(rows[i]["spans"].split(",")) | {""}


def test_context_and_checksums_decide_further_kinds():
    names = {i: [s[2] for s in spans] for i, spans in find_spans(pa.array(TEXTS)).items()}
    assert names[4] == ["iban"]
    assert names[5].count("national_id") == 2


def test_accounts_end_before_the_next_word():
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947", "ES9121000418450200051332"]
    for account in accounts:
        for after in (" BIC CAIXESBB", " EUR", " IBAN", ", paid", "", f" {accounts[1]}"):
            spans = [s[:3] for s in find_spans(pa.array([f"account {account}{after}"])).get(0, []) if s[2] == "iban"]
            second = [(9 + len(account), 9 + len(account) + len(accounts[1]), "iban")] if after.endswith(accounts[1]) else []
            assert spans == [(8, 8 + len(account), "iban"), *second]


def test_long_runs_take_linear_time():
    assert find_spans(pa.array([TEXTS[-1], "a" * 200_000 + "@" + "b" * 200_000 + " x@y.z"]))[1][-1][2] == "email"


def test_masking_changes_only_texts_with_spans(spark):
    docs = documents(spark, [*TEXTS, None, "plain"])
    rows = {r["doc_id"]: r for r in mask_personal_data(docs).collect()}
    assert rows[3]["text"] == "call <PHONE> or <PHONE>, +12, +1 2 3" and rows[3]["n_chars"] == len(rows[3]["text"])
    assert rows[6]["text"] == "é ü <IP> ñ <EMAIL>" and rows[9]["text"] == "plain" and rows[8]["text"] is None
    assert mask_personal_data(spark.createDataFrame([], SCHEMA)).count() == personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
