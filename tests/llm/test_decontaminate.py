import random
import re

from reelgrid.llm.decontaminate import ItemAutomaton, find_passages, remove_passages, without_words, words_of
from tests.llm.helpers import documents, odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(words, items, window):
    hit, found = set(), set()
    for item, own in items:
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_automaton_equals_window_lookup():
    """Few distinct words, so that items overlap in every way."""
    rng = random.Random(9)
    for _ in range(300):
        letters = [b"a", b"b", b"c"][: rng.randrange(1, 4)]
        window = rng.randrange(1, 6)
        items = [(i, [rng.choice(letters) for _ in range(rng.randrange(0, 12))]) for i in range(rng.randrange(0, 5))]
        words = [rng.choice([*letters, b"z"]) for _ in range(rng.randrange(0, 40))]
        spans, found = ItemAutomaton(items, window).matches(words)
        assert ({i for a, b in spans for i in range(a, b)}, found) == expected(words, items, window)


def test_words_are_runs_of_letters_digits_and_other_scripts():
    text = "It's 3.5 km—Ünïcode, Ключ_Q! \x00x"
    assert words_of(text) == [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))]


def test_spans_are_cut_out():
    assert without_words("Один, two three. Four!", [(1, 3)]) == "Один, . Four!"
    assert without_words("a b c", [(0, 1), (2, 3)]) == " b "


def test_passages_are_found_and_removed(spark):
    item = "Which of the seven small planets turns the other way around the sun"
    clean = "nothing of interest is said here at all " * 5
    docs = documents(spark, [f"{clean}{item.upper()}! {clean}", clean, item, *odd_texts()]).withColumnRenamed("lang", "items")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.n_words): (r.spans, r.items) for r in find_passages(docs, benchmark).collect()}
    assert found[0, 93] == ([(40, 53)], ["7"])
    assert found[1, 40] == ([], [])
    assert found[2, 13] == ([(0, 13)], ["7"])
    kept = {r.doc_id: r for r in remove_passages(docs, benchmark).where("doc_id < 3 and n_chars > 150").collect()}
    assert set(kept) == {0, 1} and kept[0].text == f"{clean}! {clean}" and kept[0].n_chars == len(kept[0].text)
    assert kept[1].text == clean
    assert remove_passages(docs, benchmark).count() == docs.count() - 1


def test_a_benchmark_in_parts_counts_as_one(spark):
    """Items of several parts, one of them longer than a part, cover a text together."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([12, 14, 200, 3, 11, 12])]
    first, second, long = (items[i][1] for i in (0, 1, 2))
    plain = " ".join(word() for _ in range(30))
    # Two items make up most of the third text, either alone less than half.
    texts = [long, f"{plain} {first}", f"{first} {plain[:139]} {second}", f"{plain} {items[3][1]} {plain} {items[5][1]}", plain, *[f"{plain} {second}"] * 3, *odd_texts()]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*items, (None, items[4][1]), (9, None)], "item_id long, text string")
    ordered = lambda df: sorted(map(repr, df.collect()))
    whole, parts = (ordered(find_passages(docs, benchmark, part_bytes=size)) for size in (10**6, 300))
    assert whole == parts and len(parts) == len(texts)
    found = {r.doc_id: (r.spans, r.items) for r in find_passages(docs.where("doc_id < 5"), benchmark, part_bytes=300).collect()}
    assert found[0] == ([(0, 200)], ["2"]) and found[2] == ([(0, 12), (32, 46)], ["0", "1"]) and found[4] == ([], [])
    whole, parts = (remove_passages(docs, benchmark, part_bytes=size) for size in (10**6, 300))
    assert ordered(whole) == ordered(parts) and parts.columns == docs.columns
    assert parts.where("doc_id in (0, 2)").count() == 0


def test_a_benchmark_above_two_megabytes_is_taken(spark):
    item = "Which of the seven small planets turns the other way around the sun"
    benchmark = spark.createDataFrame([(1, item), (2, "filler" * 350_000)], "item_id long, text string")
    assert [r.items for r in find_passages(documents(spark, [item]), benchmark).collect()] == [["1"]]


def test_empty_tables(spark):
    docs, nothing = documents(spark, ["some text"]), spark.createDataFrame([], "item_id long, text string")
    assert remove_passages(docs, nothing).collect() == docs.collect()
    assert find_passages(documents(spark, []), nothing).collect() == []


def test_short_items_are_found_but_not_cut_out(spark):
    """Made-up texts. The item "the" is in most of them."""
    long = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, ["The cat met the dog near the old mill.", f"Before it the words {long} and after it some more of the words that stay here for good."])
    benchmark = spark.createDataFrame([(1, "the"), (2, "cat met the"), (3, long)], "item_id int, text string")
    assert [row["items"] for row in find_passages(docs, benchmark).orderBy("doc_id").collect()] == [["1", "2"], ["1", "3"]]
    kept = [row.text for row in remove_passages(docs, benchmark).orderBy("doc_id").collect()]
    assert kept == ["The cat met the dog near the old mill.", "Before it the words  and after it some more of the words that stay here for good."]
