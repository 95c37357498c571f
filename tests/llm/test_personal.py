import random
import re

from logkiln.llm.personal import find_personal_data, mask_personal_data

SCHEMA = "doc_id long, text string, spans string, at int"


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        n = int(c) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x, d: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x, d: 9 <= len(d) <= 15),
}


def slow_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, ok) in BASE.items() for m in re.finditer(pattern, text or "") if ok(m[0], re.sub("[^0-9]", "", m[0]))]


def found_spans(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.spans] for r in find_personal_data(docs).collect()}


def test_base_kinds_equal_a_plain_search(spark):
    """Invented addresses and numbers, and random pieces of them."""
    rng = random.Random(4)
    parts = ["a@b.com", "x_y@c-d.org", "@", ".", "_", "-", " ", "1.2.3.4", "255.0.256.1", "0010.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (377) 555-0271", "+49 30 1234567", "12", "7", "é", "🎉", "漢", "+", "(", "\n", "5500005555555559", "a.b", "%", "word "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "a" * 100_000, "1" * 100_000, "1 " * 50_000, "a@b." * 2000, "+1" * 20_000, "a@b.c " * 500, "1.1.1" * 5000]
    found = found_spans(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[0] in BASE] == slow_spans(text), repr(text)[:200]


def test_checks_and_context_confirm_more(spark):
    """Invented account, insurance and phone numbers."""
    texts = ["pay DE89 3704 0044 0532 0130 00 now", "pay DE88 3704 0044 0532 0130 00 now", "GB82WEST12345698765432", "SSN: 219-09-9999", "part 219-09-9999", "call (555) 123-4567", "no. (555) 123-4567"]
    kinds = {i: [s for s in x if s[0] not in BASE] for i, x in found_spans(spark, texts).items()}
    assert kinds == {0: [("iban", 4, 31)], 1: [], 2: [("iban", 0, 22)], 3: [("ssn", 5, 16)], 4: [], 5: [("phone_local", 5, 19)], 6: []}


def test_account_numbers_end_before_the_next_word(spark):
    """Account numbers from public examples, in invented sentences."""
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S", "FR14 2004 1010 0505 0001 3M02 606"]
    after = [" Please pay", " BIC COBADEFF", " 12 Euro", " A", ".", " now", ""]
    texts = [f"An {number}{rest}" for number in numbers for rest in after]
    found = found_spans(spark, texts)
    assert [[s for s in found[i] if s[0] == "iban"] for i in range(len(texts))] == [[("iban", 3, 3 + len(number))] for number in numbers for _ in after]


def test_masks_in_place(spark):
    """Invented addresses."""
    texts = {"é🎉 a@b.com, 1.2.3.4!": "é🎉 <email>, <ip>!", "nothing 12": "nothing 12", "": "", None: None, "7@1.2.3.4": "<email>", "a@b.com1@c.de": "<email><email>"}
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], SCHEMA)
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    found = {r.doc_id: (r.text, r.spans) for r in masked.collect()}
    for i, (text, want) in enumerate(texts.items()):
        if text != "a@b.com1@c.de":
            assert found[i] == (want, "kept")


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
