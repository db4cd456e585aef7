"""Line-level quality filtering: remove non-prose lines, then drop documents that lose too much text.

All rules are built-in per-row expressions, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from airledger.llm.batches import row_struct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Punctuation that ends a sentence or introduces a list (Latin, CJK, Arabic, Indic), plus any closing quotes.
SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*\s*$"""
REPEATED_PUNCTUATION = ("!!", "??")
MENU_SEPARATORS = (" | ", " > ", " » ", " › ", " · ", " • ", " :: ")
# Labels of web page navigation controls, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "share",
    "print",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "skip to content",
    "skip to main content",
    "log in",
    "login",
    "sign in",
    "sign up",
    "contact us",
)
# Phrases typical of legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "click here to",
    "follow us on",
    "lorem ipsum",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation", "repeated")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum fraction of a document's characters (excluding blank lines) that the line rules may remove.
    max_loss: float = 0.5
    max_symbols_per_word: float = 0.5
    max_shouts_per_word: float = 0.3
    max_words_per_menu_item: int = 4
    # Longer lines are exempt from the terminal punctuation check and the boilerplate check, respectively.
    max_fragment_words: int = 6
    max_notice_words: int = 30


def clean_lines(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return quality metrics, cleaned text and the filter decision for each row of `doc_id` and `text`.

    Words are split on ASCII whitespace and lines on line feeds. The output has `doc_id` and:

    - `n_words`, `word_chars` (code points in words), `n_symbols` (characters in SYMBOLS), `n_dup_lines` (non-blank
      lines that duplicate an earlier line) and `n_repeat_words` (words in any trigram that occurs more than once);
    - `base_failed`: whether the document has too few words or too many repeated words;
    - `removed`: line counts by first failed rule in LINE_RULES, and `lost_share`: the fraction of characters removed;
    - `clean_text`: the remaining non-blank lines, and `kept`: true unless `base_failed` or `lost_share` is too high.

    Null text is treated as empty: all counts are 0 and `kept` is false. Rows are evaluated independently, so duplicate
    rows and null IDs are preserved, other columns are ignored, and empty input produces empty output. Runs in
    O(n log n) time in the length of the text.
    """
    return documents.select(
        "doc_id", inline(array(_assess_quality(col("text"), limits)))
    )


def keep_clean(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return all columns of the documents that pass, with `text` cleaned and `n_chars` recomputed if present."""
    # Use a generator so the assessment is evaluated once; a plain column would be re-evaluated in the filter.
    result = explode(array(_assess_quality(col("text"), limits)))
    assessed = documents.select(
        row_struct(documents).alias("row"), result.alias("result")
    )
    cleaned = col("row").withField("text", col("result.clean_text"))
    if "n_chars" in documents.columns:
        length = F.length("result.clean_text").cast(
            documents.schema["n_chars"].dataType
        )
        cleaned = cleaned.withField("n_chars", length)
    return assessed.filter("result.kept").select(cleaned.alias("row")).select("row.*")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for reuse in `body`, even inside lambdas, where Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def _assess_quality(text: Column, limits: QualityThresholds) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        n_words = words["n_words"]
        n_repeated = words["n_repeat_words"]
        base_failed = (n_words < limits.min_words) | (
            100 * n_repeated > limits.max_repeat_percent * n_words
        )
        lost_share = coalesce(
            try_divide(lines["n_chars"] - lines["kept_chars"], lines["n_chars"]),
            lit(0.0),
        )
        columns = {
            "n_words": n_words,
            "word_chars": words["word_chars"],
            "n_symbols": metrics["n_symbols"],
            "n_dup_lines": lines["removed"]["repeated"],
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= limits.max_loss),
            "lost_share": lost_share,
            "removed": lines["removed"],
            "clean_text": lines["clean_text"],
        }
        return _struct(**columns)

    def compute_metrics(doc_text: Column) -> Column:
        return _struct(
            words=_let(
                regexp_extract_all(doc_text, lit(WORD_PATTERN), 0),
                _compute_word_metrics,
            ),
            lines=_let(
                F.filter(split(doc_text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                lambda x: _clean_lines(x, limits),
            ),
            n_symbols=_count_occurrences(doc_text, SYMBOLS),
        )

    return _let(
        _let(coalesce(text.cast("string"), lit("")), compute_metrics), apply_thresholds
    )


def _compute_word_metrics(words: Column) -> Column:
    """Count words, their characters, and the words covered by repeated trigrams.

    Sorting makes duplicate trigrams adjacent; each word position they cover is then counted once.
    """
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", start=1)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)

    def count_repeated_words(trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            current, previous = trigrams[i], trigrams[i - 1]
            return (
                (current["c"] == previous["c"])
                & (current["b"] == previous["b"])
                & (current["a"] == previous["a"])
            )

        def get_word_positions(i: Column) -> Column:
            return array(
                *(
                    trigrams[i - lag]["place"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                )
            )

        duplicate_indices = F.filter(F.slice(positions, 2, n_trigrams), equals_previous)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return _struct(
        n_words=size(words).cast("bigint"),
        word_chars=F.length(concat_ws("", words)).cast("bigint"),
        n_repeat_words=_let(
            sort_array(arrays_zip(*shifted, positions.alias("place"))),
            count_repeated_words,
        ).cast("bigint"),
    )


def _clean_lines(lines: Column, limits: QualityThresholds) -> Column:
    """Deduplicate lines and apply the line rules. Later occurrences of a line are counted as `repeated`."""

    def summarize(evaluated: Column) -> Column:
        valid_lines = F.filter(evaluated, lambda line: line["failure"].isNull())["text"]

        def count_failures(rule: str) -> Column:
            return size(F.filter(evaluated, lambda line: line["failure"] == rule))

        removed = {rule: count_failures(rule) for rule in LINE_RULES} | {
            "repeated": size(lines) - size(evaluated)
        }
        return _struct(
            removed=_struct(
                **{rule: count.cast("bigint") for rule, count in removed.items()}
            ),
            n_chars=F.length(concat_ws("", lines)),
            kept_chars=F.length(concat_ws("", valid_lines)),
            clean_text=concat_ws("\n", valid_lines),
        )

    def evaluate_line(line: Column) -> Column:
        n_words = regexp_count(line, lit(WORD_PATTERN))
        return _struct(
            text=line,
            failure=_let(
                n_words, lambda count: _first_failed_rule(line, count, limits)
            ),
        )

    return _let(transform(array_distinct(lines), evaluate_line), summarize)


def _first_failed_rule(
    line: Column, n_words: Column, limits: QualityThresholds
) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all of them."""
    is_short = n_words <= limits.max_fragment_words
    is_nav_label = is_short & line.rlike(
        rf"(?i)^\W*(?:{'|'.join(NAVIGATION_LABELS)})\W*$"
    )
    is_menu = _let(
        _count_occurrences(line, MENU_SEPARATORS),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= limits.max_words_per_menu_item * (n_seps + 1)),
    )
    is_boilerplate = (n_words <= limits.max_notice_words) & _let(
        F.lower(line),
        lambda lower: greatest(
            *(lower.contains(phrase) for phrase in BOILERPLATE_PHRASES)
        ),
    )
    is_noisy = (
        _count_occurrences(line, SYMBOLS) > limits.max_symbols_per_word * n_words
    ) | (
        _count_occurrences(line, REPEATED_PUNCTUATION)
        > limits.max_shouts_per_word * n_words
    )
    return (
        when(is_nav_label | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | (is_short & ~line.rlike(SENTENCE_END_PATTERN)), "punctuation")
    )


def _count_occurrences(text: Column, substrings: str | tuple[str, ...]) -> Column:
    """Count all occurrences of the substrings (or of each character, if given a string). Much cheaper than a regex."""
    counts = [
        (octet_length(text) - octet_length(replace(text, lit(x)))) / len(x.encode())
        for x in substrings
    ]
    return sum(counts[1:], counts[0]).cast("bigint")


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
