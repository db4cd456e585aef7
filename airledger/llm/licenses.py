"""License scanning: match notices to templates by TF-IDF cosine similarity, falling back to ancestor license files."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    struct,
    substring_index,
    transform,
    when,
)

from airledger.llm.batches import long_id, shared, split_batches_by_size, text_or_empty
from airledger.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from airledger.operators.skew import salted_join
from airledger.sources.scratch import materialize_as_parquet

MIN_SIMILARITY = 0.55
# Every license statement is assumed to contain one of these keywords once lowercased.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
    "released under",
    "cc by",
    "gpl",
)
# Allow line breaks and comment markers between the words of a multi-word keyword.
LICENSE_KEYWORD_PATTERN = "|".join(LICENSE_KEYWORDS).replace(" ", r"\W+")
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib))?$"
)
# Maximum number of consecutive lines without a keyword within a single notice.
MAX_LINES_BETWEEN_KEYWORDS = 8
SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+(?=[^\W\d])")
TERM_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")


class TemplateIndex:
    """An inverted index of license templates, represented as sparse TF-IDF vectors of unigrams and bigrams.

    A term's document frequency is the number of licenses that use it, so weights do not depend on the scanned corpus.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._licences = [spdx_id for spdx_id, _ in templates]
        licenses_by_term = defaultdict(set)
        for spdx_id, template_text in templates:
            for term in _extract_terms(template_text):
                licenses_by_term[term].add(spdx_id)
        self._rarest = 1 + math.log(1 + len(set(self._licences)))
        self._idf = {
            term: self._rarest - math.log(len(licenses))
            for term, licenses in licenses_by_term.items()
        }
        postings = defaultdict(list)
        for template_id, (_, template_text) in enumerate(templates):
            for term, weight in self.vector(template_text).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def vector(self, passage: str) -> dict[str, float]:
        """Return the L2-normalized TF-IDF vector of a passage. Out-of-vocabulary terms get the maximum IDF."""
        counts = Counter(_extract_terms(passage))
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, self._rarest)
            for term, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def nearest(self, passage: str) -> tuple[float, str | None]:
        """Return the cosine similarity and license of the closest template. Ties go to the first template."""
        similarities = np.zeros(len(self._licences))
        for term, weight in self.vector(passage).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                similarities[template_ids] += weight * weights
        return (
            (round(similarities.max(), 9), self._licences[similarities.argmax()])
            if similarities.any()
            else (0.0, None)
        )

    def declared(
        self, text: str, is_license_file: bool, min_similarity: float
    ) -> tuple[float | None, str | None]:
        """Return the best (similarity, license) match in a text. Any matched license outranks ALL_RIGHTS_RESERVED."""
        passages = {
            *_find_candidate_passages(text),
            *([text] if is_license_file else []),
        }
        matches = [
            match
            for match in map(self.nearest, passages)
            if match[1] and match[0] >= min_similarity
        ]
        return max(
            matches,
            key=lambda match: (match[1] != ALL_RIGHTS_RESERVED, match),
            default=(None, None),
        )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file, given rows of `doc_id`, `path` and `text`.

    Returns `doc_id`, `path`, `license`, `similarity`, `origin` and `license_path`. The origin is `own` if the text
    declares a license anywhere. Otherwise it is `inherited` from the recognized license file (LICENSE, COPYING, etc.)
    in the nearest enclosing directory, and `license_path` points to that file. If neither applies, the origin is
    `none` and `license`, `similarity` and `license_path` are null. When a directory has several license files, the
    one with the highest similarity is used, with ties broken by ascending path.

    Null or empty text declares no license, and rows with a null path never inherit one. Paths are split on slashes,
    ignoring empty and "." segments. Duplicate rows and null IDs are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    scanned = materialize_as_parquet(
        _detect_declared_licenses(
            files, TemplateIndex(templates or standard_templates()), min_similarity
        )
    )
    license_info = struct("license", "similarity", col("path").alias("license_path"))
    directory_licenses = (
        scanned.filter(col("is_licence_file") & col("license").isNotNull())
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            min_by(license_info, struct(-col("similarity"), "path", "license")).alias(
                "grant"
            )
        )
    )
    ancestors = _with_ancestors(scanned.select("directory").dropna().distinct())
    inherited = (
        salted_join(ancestors, directory_licenses, "ancestor", col("directory"))
        .groupBy("directory")
        .agg(max_by("grant", length("ancestor")).alias("grant"))
    )
    joined = salted_join(
        scanned.dropna(subset="directory"),
        inherited,
        "directory",
        struct("doc_id", "path"),
        "left",
    )
    all_files = joined.unionByName(
        scanned.filter(col("directory").isNull()), allowMissingColumns=True
    )
    is_own = col("license").isNotNull()
    origin = (
        when(is_own, "own")
        .when(col("grant").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = all_files.withColumns(
        {"found": when(is_own, license_info).otherwise(col("grant")), "origin": origin}
    )
    return resolved.select(
        "doc_id",
        "path",
        "found.license",
        "found.similarity",
        "origin",
        "found.license_path",
    )


def _extract_terms(passage: str) -> list[str]:
    words = TERM_PATTERN.findall(passage.lower().replace("licenc", "licens"))
    return [*words, *map(" ".join, zip(words, words[1:]))]


def _has_license_keyword(text: str) -> bool:
    return any(map(text.lower().__contains__, LICENSE_KEYWORDS))


def _find_candidate_passages(text: str) -> Iterator[str]:
    """Yield sentences and paragraphs containing a license keyword, plus line ranges spanning nearby keywords."""
    lines = text.splitlines()
    hits = [
        line_number
        for line_number, line in enumerate(lines)
        if _has_license_keyword(line)
    ]
    for line_number in hits:
        yield from filter(
            _has_license_keyword, SENTENCE_BREAK.split(lines[line_number])
        )
    paragraphs = "\n".join(
        line if TERM_PATTERN.search(line) else "" for line in lines
    ).split("\n\n")
    yield from (
        para
        for para in paragraphs
        if _has_license_keyword(para)
        or re.search(LICENSE_KEYWORD_PATTERN, para.lower())
    )
    for span in (
        np.split(
            hits, np.flatnonzero(np.diff(hits) > MAX_LINES_BETWEEN_KEYWORDS + 1) + 1
        )
        if hits
        else ()
    ):
        yield "\n".join(lines[span[0] : span[-1] + 1])


def _detect_declared_licenses(
    files: DataFrame, index: TemplateIndex, min_similarity: float
) -> DataFrame:
    """Return each file's `directory` (with a trailing slash) and the license declared in its own text."""
    broadcast_index = shared(files.sparkSession, index)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            has_keyword = pc.match_substring_regex(
                batch["text"], LICENSE_KEYWORD_PATTERN, ignore_case=True
            )
            texts = pc.if_else(
                pc.or_(has_keyword, batch["is_licence_file"]), batch["text"], ""
            )
            rows = zip(texts.to_pylist(), batch["is_licence_file"].to_pylist())
            similarities, licenses = zip(
                *(broadcast_index.value.declared(*row, min_similarity) for row in rows)
            )
            result = batch.drop_columns("text").append_column(
                "license", pa.array(licenses, pa.string())
            )
            yield result.append_column(
                "similarity", pa.array(similarities, pa.float64())
            )

    normalized_path = regexp_replace(concat(lit("/"), "path"), r"/\.?(?=/)", "")
    is_license_file = coalesce(
        substring_index("path", "/", -1).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    inputs = files.select(
        long_id("doc_id"),
        "path",
        regexp_extract(normalized_path, r"(?s)^.*/", 0).alias("directory"),
        is_license_file.alias("is_licence_file"),
        text_or_empty("text"),
    )
    return inputs.mapInArrow(
        scan_batches,
        f"{inputs.drop('text').schema.toDDL()}, license string, similarity double",
    )


def _with_ancestors(directories: DataFrame) -> DataFrame:
    """Explode each directory into one row per `ancestor`, from the root down to the directory itself."""
    depths = sequence(lit(1), regexp_count("directory", lit("/")))
    ancestors = transform(
        depths,
        lambda depth: call_function("substring_index", "directory", lit("/"), depth),
    )
    return directories.withColumn("ancestor", explode(ancestors)).withColumn(
        "ancestor", expr("ancestor || '/'")
    )
