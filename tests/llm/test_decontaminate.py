import random

import pytest

from logkiln.llm.decontaminate import UNITS, Template, find_benchmark_items, remove_contaminated

SCHEMA = "doc_id long, text string, item long, hash string"
# Questions made up for the test.
ITEMS = [
    (1, "Maria buys 12 apples for 3 dollars each and gives 12 of them to her brother Peter before lunch. How many are left?"),
    (2, "A train leaves the old station at noon and travels along the river until it reaches the last village in the valley."),
    (3, "Too short to find."),
    (2, "A train leaves the old station at noon and travels along the river until it reaches the last village in the valley."),
    (None, "This question has no number of its own but is otherwise just as long as all of the others here."),
    (5, None),
]
TEXTS = {
    10: ("as is", "And so it goes on. " + ITEMS[0][1] + " More text.", {(1, True)}),
    11: ("new values", "He buys the rest. Anna buys 15 apples for 4 euros each and gives 15 of them to her brother Tom before lunch. How many", {(1, False)}),
    12: ("values that do not match", "Anna buys 15 apples for 4 euros each and gives 16 of them to her brother Tom before lunch.", set()),
    13: ("within words and marks", "x | " + " | ".join(ITEMS[1][1].split()) + " | y", {(2, True)}),
    14: ("half of it", "we saw that it travels along the river until it reaches the last village in the valley", {(2, True)}),
    15: ("unrelated", "The river reaches the village and the train is old, at noon it leaves along the valley until the last station travels.", set()),
    16: ("none", None, set()),
    17: ("empty", "", set()),
    18: ("both", ITEMS[0][1] + "\n" + ITEMS[1][1], {(1, True), (2, True)}),
}


@pytest.fixture(scope="module")
def tables(spark):
    docs = [(i, t, 1, "x") for i, (_, t, _) in TEXTS.items()] + [(10, TEXTS[10][1], 1, "x"), (None, TEXTS[10][1], 1, "x")]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id long, text string, doc_id string")


def test_finds_items_with_old_and_new_values(tables):
    found = {(r.doc, r.item, r.same_values) for r in find_benchmark_items(*tables, width=8).collect()}
    assert found == {(doc, *x) for doc, (_, _, want) in TEXTS.items() for x in want}


def test_keeps_clean_rows_and_all_columns(tables):
    docs, benchmark = tables
    kept = remove_contaminated(docs, benchmark, width=8)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {doc for doc, (_, _, want) in TEXTS.items() if not want}


def found_in(spark, item, text):
    """Whether ``text`` holds ``item``, and whether with the same values."""
    docs, benchmark = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    return [r.same_values for r in find_benchmark_items(docs, benchmark).collect()]


def test_changed_values_may_become_equal(spark):
    """Questions made up for the test, with new values, names and units."""
    item = "He worked for 1 hour on the first day and then for 2 hours on the next day at 12 dollars."
    assert found_in(spark, item, "He worked for 2 hours on the first day and then for 3 hours on the next day at 3 dollars.") == [False]
    assert found_in(spark, "Peter has 3 more. Then he gives 2 of them away to us.", "Anna has 5 more. Then he gives 5 of them away to us.") == [False]
    long = "They sold 12 old books in the morning and then went home for lunch, where they read all of the others and sold 12 more."
    assert found_in(spark, long, long.replace("12 more", "15 more")) == [False]


def test_short_items_and_items_of_values_are_found_word_for_word(spark):
    """Questions made up for the test."""
    assert found_in(spark, "What is the capital of France?", "Quiz: what is the capital of France? Paris.") == [True]
    assert found_in(spark, "What is the capital of France?", "What is the capital of Spain?") == []
    values = "12 + 7 = 19, 19 + 4 = 23, 23 + 8 = 31, 31 + 5 = 36, 36 + 1 = 37"
    assert found_in(spark, values, f"Sums: {values}.") == [True]
    assert found_in(spark, values, values.replace("1", "2")) == []


def test_short_items_are_no_part_of_a_sentence(spark):
    """Answers made up for the test."""
    assert found_in(spark, "Yes.", "He said yes to it.\nYes, he did") == []
    assert found_in(spark, "Yes.", "Did he?\n - yes\nHe did") == [True]
    assert found_in(spark, "Yes.", "Did he? Yes! He did") == [True]
    assert found_in(spark, "Old river bed", "They saw the old river bed.") == []


def test_a_shared_opening_counts_once(spark):
    """Questions made up for the test, which all open with one phrase."""
    opening = "Read the following passage with care and then answer the question about it:"
    numbers = ["eins", "zwei", "drei", "vier", "elf", "acht"]
    endings = [" ".join(f"{number}{k}x" for k in range(12)) for number in numbers]
    benchmark = spark.createDataFrame([(k, f"{opening} {ending}") for k, ending in enumerate(endings)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{opening} nothing else"), (2, f"{opening} {endings[3]}"), (3, endings[5])], "doc_id long, text string")
    assert {(r.doc, r.item) for r in find_benchmark_items(docs, benchmark).collect()} == {(1, 0), (2, 0), (2, 3), (3, 5)}


def test_characters_count_as_words_in_scripts_without_spaces(spark):
    """A Chinese question made up for the test."""
    assert found_in(spark, "小明有十二个苹果，他给了朋友三个，还剩几个？", "练习：小明有十二个苹果，他给了朋友三个，还剩几个？答案是九。") == [True]


def test_placeholders():
    template = Template([b"The 3 cats of Bob ate 2.5 kg, said Bob.", b"", b"NOW 7"])
    assert template.kind.tolist() == [0, 1, 0, 0, 2, 0, 1, 3, 0, 2, 0, 1]
    assert template.edges.tolist() == [0, 10, 10, 12]


def plain_words(text):
    """The kind, plain form and end of a sentence of each word of ``text``, one word after the other."""
    out = []
    for word in text.replace("\n", " \x1e ").split(" "):
        core = word.strip(".,;:!?()[]{}\"'`*|#$%&<>~_=+-/\\\x1e")
        lowered = "".join(c.lower() if c.isascii() else c for c in core)
        ends = word.rstrip("\"')]")[-1:] in tuple(".!?:\x1e")
        if core:
            number = core[0] in "0123456789" and not core.strip("0123456789.,:/%-")
            kind = 1 if number else 3 if lowered in UNITS.split() else 2 if core[0].isupper() and core[1:].islower() else 0
            out.append([kind, lowered, ends])
        elif out:
            out[-1][2] |= ends
    if out:
        out[-1][2] = True
    return out


def test_words_equal_a_plain_version():
    """Random words made up for the test, some of them longer than any real one."""
    deal = random.Random(5)
    pieces = ["a", "B", "É", "é", "1", "2", ".", ",", "-", "\n", " ", " ", " ", "km", "Hours", '"', ")", "?", "Ж", "ж", "€", "%", "x" * 70, "X" + "y" * 8]
    texts = ["".join(deal.choices(pieces, k=deal.randrange(40))) for _ in range(3000)]
    template = Template([text.encode() for text in texts])
    wanted = [plain_words(text) for text in texts]
    words = [word for text in wanted for word in text]
    assert (template.edges[1:] - template.edges[:-1]).tolist() == [len(text) for text in wanted]
    assert template.named.tolist() == [kind for kind, _, _ in words]
    assert template.closes.tolist() == [ends for _, _, ends in words]
    pairs = set(zip(template.value.tolist(), (form for _, form, _ in words), strict=True))
    assert len(pairs) == len({value for value, _ in pairs}) == len({form for _, form in pairs})


def test_empty_tables(spark, tables):
    docs, benchmark = tables
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()
