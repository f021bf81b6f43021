"""Tokenising, normalising, measuring and counting text."""

from riverbed.operators.text import explode_chars, tokenize, with_lengths
from riverbed.plans.text import count_words, sample_counts

# Made up for the test; the totals below are counted by hand.
SENTENCES = [
    "The market opens at six.",
    "Bread, cheese and apples;",
    "the bread sells first.",
    "Rain or shine, the market opens!",
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


def _tokens(spark, values, normalize="none"):
    rows = tokenize(_lines(spark, values), keep=["line_no"], normalize=normalize).collect()
    out = {i: [] for i in range(len(values))}
    for r in sorted(rows, key=lambda r: (r.line_no, r.pos)):
        out[r.line_no].append(r.word)
    return [out[i] for i in range(len(values))]


def test_split_at_single_spaces_like_the_jvm(spark):
    values = ["a  b", " a", "a  ", "", " ", "a\tb", "x\r", "  "]
    assert _tokens(spark, values) == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["x\r"], []]


def test_tokens_rejoin_to_the_line_without_trailing_spaces(spark):
    values = ["a  b  ", " lead", "mid  dle", "single"]
    for value, toks in zip(values, _tokens(spark, values)):
        assert " ".join(toks) == value.rstrip(" ")


def test_letters_only(spark):
    assert _tokens(spark, ["one two three"], "letters") == [["one", "two", "three"]]
    assert _tokens(spark, ["Late again, SAID Tom?!"], "letters") == [["late", "again", "said", "tom"]]
    assert _tokens(spark, ["42 Café"], "letters") == [["", "caf"]]


def test_word_count_golden(spark):
    counts = {r.word: r.total for r in count_words(_lines(spark, SENTENCES)).collect()}
    assert sum(counts.values()) == 19
    assert {w: n for w, n in counts.items() if n > 1} == {"the": 3, "market": 2, "opens": 2, "bread": 2}
    assert len(counts) == 14


def test_word_count_order(spark):
    rows = count_words(_lines(spark, ["b a", "a c", "c b", "a"])).collect()
    assert [(r.word, r.total) for r in rows] == [("a", 3), ("b", 2), ("c", 2)]


def test_lower_uses_full_unicode_rules(spark):
    assert _tokens(spark, ["ΟΔΟΣ ΣΑ İx"], "lower") == [["οδος", "σα", "i̇x"]]


def test_sample_takes_first_words_with_full_counts(spark):
    lines = _lines(spark, ["b a a", " A", "c"] * 3)
    rows = sample_counts(lines, n=2).collect()
    assert [(r.word, r.total) for r in rows] == [("", 3), ("a", 9)]


def test_lengths_in_utf16_units_and_code_points(spark):
    df = with_lengths(_lines(spark, ["a😀", "", "é", "❤️"])).orderBy("line_no").collect()
    assert [(r.utf16_length, r.code_points) for r in df] == [(3, 2), (0, 0), (2, 2), (2, 2)]


def test_characters_are_code_points(spark):
    rows = explode_chars(_lines(spark, ["a😀 b", ""]), keep=["line_no"]).orderBy("line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.ch) for r in rows] == [(0, 0, "a"), (0, 1, "😀"), (0, 2, " "), (0, 3, "b")]
    assert all(isinstance(r.pos, int) for r in rows)


def test_no_python_udf_in_text_plans(spark):
    plan = count_words(_lines(spark, SENTENCES))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
