"""Corpus-wide line deduplication using winnowing over line hashes. Uses no Python UDFs.

A *run* is a sequence of consecutive lines with at least ``min_lines`` lines or ``min_chars`` characters. The *window*
at a line is the shortest run that starts there, and its minimum line hash is a *fingerprint*. Every run contains a
window, so identical runs always share a fingerprint. Only fingerprints are shuffled. Duplicate fingerprints are
extended in both directions into the surrounding runs of up to ``min_lines`` lines, and each run is compared with its
first occurrence. Longer duplicates are the union of these overlapping runs. There is no pairwise comparison and hot
keys are salted, so a line shared by a third of the corpus costs no more than any other.

A line shorter than ``min_chars`` that appears in at least ``min_docs`` documents is boilerplate and counts as a
single-line run. It is not necessarily a fingerprint, so short-line hashes are counted separately from the winnowing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.corpus import document_key, text_or_empty
from stockwright.operators.checkpoints import materialize
from stockwright.operators.joins import lookup, materialize_with_size
from stockwright.operators.skew import SkewedFrame


def dedup_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100, min_docs: int = 100
) -> DataFrame:
    """Remove every run of lines that has a complete earlier occurrence from the documents (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, the deduplicated ``text``, the original line count ``n_lines`` and the
    0-based ``removed_lines``. Occurrences are ordered by id, then by position in the text. Lines are compared by
    64-bit hash and length after removing carriage returns and trimming spaces. Blank lines are ignored when matching
    and removed only from inside a removed run. With the defaults, any repeated line of more than 50 words counts as a
    single-line run, as does any line that appears in at least 100 documents.

    Null and empty texts are unchanged; a text with all its lines removed becomes empty. Long texts are not truncated.
    Different texts with the same id are ordered by text hash, and null ids sort last. Duplicate rows count as one
    document, so they get the same result and are not deduplicated against each other. Empty input returns no rows,
    and other columns are ignored.
    """
    return _rewrite_documents(
        docs.select("doc_id", "text"), min_lines, min_chars, min_docs
    ).select(
        "row.doc_id",
        "text",
        "n_lines",
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def remove_duplicate_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100, min_docs: int = 100
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines`, preserving all columns and dropping rows that become blank."""
    rewritten = _rewrite_documents(docs, min_lines, min_chars, min_docs).filter(
        ~F.coalesce("emptied", F.lit(False))
    )
    return rewritten.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _rewrite_documents(
    docs: DataFrame, min_lines: int, min_chars: int, min_docs: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its new ``text``, ``n_lines``, ``removed`` and ``emptied``."""
    winnowed = _winnow_documents(docs, min_lines, min_chars)
    runs = _find_duplicate_runs(winnowed, min_lines, min_chars).unionByName(
        _find_boilerplate_lines(winnowed, min_chars, min_docs)
    )
    removals = lookup(_select_lines_to_remove(materialize(runs)))
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc")).join(
        removals, "doc", "left"
    )
    original_text = F.col("row.text").cast("string")
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return rows.withColumn("lines", F.split(original_text, "\n")).select(
        "row",
        F.when(F.col("removed").isNull(), original_text)
        .otherwise(deduped_text)
        .alias("text"),
        F.when(original_text != "", F.size(lines))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        "removed",
        "emptied",
    )


def _winnow_documents(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the positions (``places``), ``hashes`` and lengths (``chars``) of each document's non-blank lines.

    ``fingerprints`` holds the indices into these arrays of the lines selected by winnowing.
    """
    trimmed = F.transform(
        F.split(F.replace(text_or_empty(), F.lit("\r")), "\n"),
        lambda line: F.trim(line),
    )
    line_info = F.transform(
        trimmed,
        lambda line, index: F.struct(
            index.alias("places"),
            F.xxhash64(line).alias("hashes"),
            F.length(line).alias("chars"),
        ),
    )
    lines = docs.select(
        document_key().alias("doc"),
        F.filter(line_info, lambda line: line["chars"] > 0).alias("lines"),
    )

    def window_argmin(_: Column, start: Column) -> Column:
        window = _slice_array(
            "hashes", start, F.get(_run_lengths(start, min_lines, min_chars), 0)
        )
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    fingerprints = F.array_distinct(
        F.array_compact(F.transform("hashes", window_argmin))
    )
    line_arrays = lines.select("doc", "lines.places", "lines.hashes", "lines.chars")
    return materialize(line_arrays.withColumn("fingerprints", fingerprints))


def _find_duplicate_runs(
    winnowed: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the ``run`` hash and ``lines`` of each run of up to ``min_lines`` lines around a duplicate fingerprint."""
    hashes = F.col("hashes")
    fingerprints = F.transform(
        "fingerprints",
        lambda i: F.struct(i.alias("at"), hashes[i].alias("fingerprint")),
    )
    positions = winnowed.select("doc", F.inline(fingerprints))
    repeated = materialize_with_size(
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = SkewedFrame(positions, "fingerprint").join(repeated, "left_semi")
    seeds = matched.groupBy("doc").agg(F.collect_set("at").alias("seeds"))

    def extend_seed(seed: Column) -> Column:
        def encode_runs_from(start: Column) -> Column:
            covering_lengths = F.filter(
                _run_lengths(start, min_lines, min_chars),
                lambda length: start + length > seed,
            )
            return F.transform(
                covering_lengths,
                lambda length: start.cast("long") * min_lines + length - 1,
            )

        return F.flatten(
            F.transform(
                F.sequence(F.greatest(seed - min_lines + 1, F.lit(0)), seed),
                encode_runs_from,
            )
        )

    # A run's start and length are encoded as one integer up to here, because array_distinct is quadratic on structs.
    def decode_run(encoded: Column) -> Column:
        start = F.floor(encoded / min_lines).cast("int")
        length = (encoded % min_lines + 1).cast("int")
        run_hash = F.xxhash64(
            _slice_array("hashes", start, length), _slice_array("chars", start, length)
        )
        return F.struct(
            run_hash.alias("run"), _slice_array("places", start, length).alias("lines")
        )

    runs = F.transform(
        F.array_distinct(F.flatten(F.transform("seeds", extend_seed))), decode_run
    )
    seeded_docs = winnowed.join(lookup(seeds), "doc").withColumn(
        "filled_lines", F.size(hashes)
    )
    return seeded_docs.select("doc", "filled_lines", F.inline(runs))


def _find_boilerplate_lines(
    winnowed: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Return a single-line ``run`` for each occurrence of a short line found in at least ``min_docs`` documents."""
    zipped = F.arrays_zip("places", "hashes", "chars")
    lines = winnowed.withColumn("filled_lines", F.size("hashes")).select(
        "doc", "filled_lines", F.inline(zipped)
    )
    short_lines = lines.filter(F.col("chars") < min_chars).select(
        "doc",
        "filled_lines",
        F.xxhash64("hashes", "chars").alias("run"),
        F.array("places").alias("lines"),
    )
    counts = short_lines.select("run", "doc").distinct().groupBy("run").count()
    return SkewedFrame(short_lines, "run").join(
        materialize_with_size(counts.filter(F.col("count") >= min_docs).select("run")),
        "left_semi",
    )


def _select_lines_to_remove(runs: DataFrame) -> DataFrame:
    """Return the ``removed`` line numbers and an ``emptied`` flag for each document that repeats an earlier run."""
    first_line = F.array_min("lines").alias("line")
    last_line = F.array_max("lines").alias("line")
    earliest = runs.groupBy("run").agg(
        F.min(F.struct("doc", last_line)).alias("earliest_end"), F.count("*").alias("n")
    )
    duplicates = SkewedFrame(runs, "run").join(
        materialize_with_size(earliest.filter("n > 1").drop("n"))
    )
    duplicates = duplicates.filter(F.struct("doc", first_line) > F.col("earliest_end"))
    runs_with_blanks = F.transform(
        "runs", lambda lines: F.sequence(F.array_min(lines), F.array_max(lines))
    )
    return (
        duplicates.groupBy("doc", "filled_lines")
        .agg(F.collect_set("lines").alias("runs"))
        .select(
            "doc",
            F.sort_array(F.array_distinct(F.flatten(runs_with_blanks))).alias(
                "removed"
            ),
            (
                F.size(F.array_distinct(F.flatten("runs"))) == F.col("filled_lines")
            ).alias("emptied"),
        )
    )


def _run_lengths(start: Column, min_lines: int, min_chars: int) -> Column:
    """Return the line counts, up to ``min_lines``, that form a valid run from non-blank line index ``start``."""

    def is_valid_run(length: Column) -> Column:
        num_chars = F.aggregate(
            _slice_array("chars", start, length), length - 1, lambda acc, x: acc + x
        )
        return (start + length <= F.size("chars")) & (
            (length == min_lines) | (num_chars >= min_chars)
        )

    return F.filter(F.sequence(F.lit(1), F.lit(min_lines)), is_valid_run)


def _slice_array(array_col: str, start: Column, length: Column) -> Column:
    """Return ``length`` consecutive elements from the 0-based index ``start``.

    Avoids the built-in ``slice``, which copies the whole array inside a lambda and so is quadratic on long texts.
    """
    return F.transform(
        F.array_repeat(start, length),
        lambda base, offset: F.get(array_col, base + offset),
    )
