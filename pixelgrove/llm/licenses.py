"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Notices are matched to templates by TF-IDF cosine similarity over unigrams and bigrams, without
shuffling the text. Inheritance is resolved once per directory by joining on its ancestors.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelgrove.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from pixelgrove.llm.tables import salted_lookup, saved, unpack_columns
from pixelgrove.runtime.shipping import distribute_package

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[sc]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
# A notice must contain one of these keywords in its first two lines.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|rights reserved|unencumbered|permission|redistribut|released under"
    r"|gplv|cc[ -]by|cc0"
)
# Every prefix of a candidate notice is scored, up to this many lines.
NOTICE_LINES = 24
MAX_TEMPLATE_CHARACTERS = 16 << 20


class LicenseMatcher:
    """An inverted index of L2-normalised TF-IDF template vectors.

    Document frequency is counted per licence. Out-of-vocabulary terms get the maximum IDF.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"Templates may hold at most {MAX_TEMPLATE_CHARACTERS} characters"
            )
        self.names = [name for name, _ in templates]
        term_counts = [
            Counter(_unigrams_and_bigrams(_tokenize(text))) for _, text in templates
        ]
        term_license_pairs = {
            (term, name)
            for name, terms in zip(self.names, term_counts)
            for term in terms
        }
        num_licenses = len(set(self.names))
        doc_freq = Counter(term for term, _ in term_license_pairs)
        self.rarest = math.log(1 + num_licenses)
        self.idf = {
            term: math.log(1 + num_licenses / count) for term, count in doc_freq.items()
        }
        postings = defaultdict(list)
        for template_id, terms in enumerate(term_counts):
            vector = {term: count * self.idf[term] for term, count in terms.items()}
            norm = math.hypot(*vector.values())
            for term, weight in vector.items():
                postings[term].append((template_id, weight / norm))
        self.postings = {
            term: [*map(np.array, zip(*pairs))] for term, pairs in postings.items()
        }

    def best_match(self, text: str, threshold: float) -> tuple[str, float] | None:
        """Return the best (licence, similarity) in ``text``, or None if none reaches ``threshold``."""
        lines = [line for line in text.splitlines() if re.search(r"\w", line)]
        keyword_indices = {
            i
            for i, line in enumerate(lines)
            if re.search(LICENSE_KEYWORD_PATTERN, line)
        }
        starts = keyword_indices | {i - 1 for i in keyword_indices if i}
        matches = (
            (name == ALL_RIGHTS_RESERVED, -similarity, -num_terms, name)
            for notice in {
                tuple(lines[start : start + NOTICE_LINES]) for start in starts
            }
            for name, similarity, num_terms in self._cosines(notice)
            if similarity >= threshold
        )
        best = min(matches, default=None)
        return best and (best[3], -best[1])

    def _cosines(self, lines: Sequence[str]) -> Iterator[tuple[str, float, int]]:
        """Score prefixes of ``lines`` incrementally, yielding (licence, cosine, distinct term count)."""
        vector = Counter()
        dot_products = np.zeros(len(self.names))
        squared_norm = 0.0
        last_word = []
        for line in lines:
            words = _tokenize(line)
            for term, count in Counter(
                _unigrams_and_bigrams(last_word + words)[len(last_word) :]
            ).items():
                weight = count * self.idf.get(term, self.rarest)
                squared_norm += weight * (2 * vector[term] + weight)
                vector[term] += weight
                if term in self.postings:
                    template_ids, template_weights = self.postings[term]
                    dot_products[template_ids] += weight * template_weights
            last_word = words[-1:]
            if dot_products.any():
                cosine = round(float(dot_products.max()) / math.sqrt(squared_norm), 9)
                yield self.names[dot_products.argmax()], cosine, len(vector)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Add licence columns to every row of ``files`` (``path``, ``text``) and drop ``text``.

    - ``license``, ``similarity``: the best match and its cosine similarity; null below ``threshold``.
    - ``origin``: ``own`` for a notice in the file itself, ``inherited`` for the nearest licence
      file in its directory or an ancestor, otherwise ``none``.
    - ``license_path``: the file that the result came from.

    A licence file that matches no template still overrides its ancestors, so null is inherited.
    Licence files in the same directory are ranked by similarity, then by path. Null and empty texts
    have no notice, and a null path inherits nothing. Duplicate rows are preserved.
    """
    distribute_package(files.sparkSession)
    matcher = LicenseMatcher(standard_templates() if templates is None else templates)

    @F.arrow_udf("license string, similarity double")
    def best_match(texts: pa.Array) -> pa.Array:
        matches = [
            text and matcher.best_match(text, threshold) for text in texts.to_pylist()
        ]
        return pa.array(
            matches, pa.struct({"license": pa.string(), "similarity": pa.float64()})
        )

    scanned_files = files.select(
        F.struct("*").dropFields("text").alias("row"),
        "path",
        F.regexp_replace("path", r"(^|/)[^/]*\z", "").alias("directory"),
        best_match(
            F.when(F.col("text").rlike(LICENSE_KEYWORD_PATTERN), F.col("text"))
        ).alias("own"),
    )
    scanned_files = saved(scanned_files, "license-notices")
    scanned_files = salted_lookup(
        scanned_files,
        _resolve_inherited_licenses(scanned_files),
        "directory",
        F.xxhash64("path"),
    )
    has_own = F.col("own.license").isNotNull()
    has_inherited = F.col("above").isNotNull()
    return unpack_columns(
        scanned_files,
        license=F.coalesce("own.license", "above.license"),
        similarity=F.coalesce("own.similarity", "above.similarity"),
        origin=F.when(has_own, "own")
        .when(has_inherited, "inherited")
        .otherwise("none"),
        license_path=F.when(has_own, F.col("path")).otherwise(F.col("above.path")),
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Return the nearest licence file as ``above`` for each directory that has or inherits one."""
    # Structs compare field by field: the deepest directory first, then the best match.
    sort_key = F.struct(
        -F.length("directory"),
        -F.coalesce("own.similarity", F.lit(0.0)),
        *("path", "own.license", "own.similarity"),
    )
    license_files = (
        scanned_files.filter(F.col("path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(sort_key).alias("above"))
    )
    directories = scanned_files.select("directory").distinct()
    ancestors = directories.withColumn(
        "ancestor", F.explode(_ancestors(F.col("directory")))
    )
    candidates = salted_lookup(
        ancestors, license_files, "ancestor", F.col("directory")
    ).dropna()
    return candidates.groupBy("directory").agg(F.min("above").alias("above"))


def _ancestors(directory: Column) -> Column:
    """Return every path from the root (an empty string) down to ``directory``, inclusive."""
    slash = F.lit("/")
    depths = F.sequence(F.lit(0), F.regexp_count(directory, slash) + 1)
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", directory, slash, depth),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(r"\d+(?:\.\d+)+|\w+", text.lower().replace("licenc", "licens"))


def _unigrams_and_bigrams(words: list[str]) -> list[str]:
    return words + [f"{first} {second}" for first, second in zip(words, words[1:])]
