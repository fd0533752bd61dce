"""Files that declare no layout: predict the layout, or propose one.

Both jobs start from a per-file character profile: for every character
position of its lines, the share of the lines holding a digit, a letter, a
space or another character there. Each batch of lines is taken apart at once
and gives its counts per file, position and class, so no task holds line texts
beyond its batch, however many lines differ.

``identify_file_layout`` trains a multinomial logistic regression (Spark ML)
on the profiles of files whose layout is declared. Layouts that describe the
same record format under different ids cannot be told apart from the lines;
the model then picks one of them. ``infer_layout_boundaries``
cuts each undeclared file's profile where the character class changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.feeds import FeedTables

# Positions up to this one are features of their own; later ones share a
# feature with their neighbours, four per doubling, so lines of any length fit.
SINGLE_POSITIONS = 128
SLOTS = SINGLE_POSITIONS + 4 * 24

# Character classes of the profile, in feature order.
CLASSES = ("9", "A", " ", ".")


def class_string(data: Column) -> Column:
    """Every character mapped to its class: ``9`` digit, ``A`` letter, space,
    ``.`` anything else."""
    s = F.regexp_replace(F.regexp_replace(data, r"[0-9]", "9"), r"\p{L}", "A")
    return F.regexp_replace(s, r"[^9A ]", ".")


#: The index in CLASSES of every byte of a text whose characters are bytes.
BYTE_CLASSES = np.array([0 if 48 <= b < 58 else 1 if 65 <= (b & 0xDF) < 91 else 2 if b == 32 else 3 for b in range(256)])


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """file_id, place (position and class in one number) and n: how many lines
    of a batch have that class at that position. Texts are of single bytes."""
    for batch in batches:
        ids, texts = batch.columns
        if not len(texts):
            continue
        _, offsets, data = texts.cast(pa.binary()).buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        lengths = np.diff(offsets)
        classes = BYTE_CLASSES[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
        pos = np.arange(len(classes)) - np.repeat(offsets[:-1] - offsets[0], lengths)
        files, of = np.unique(ids.to_numpy(), return_inverse=True)
        width = int(lengths.max()) * len(CLASSES)
        places = np.repeat(of * width, lengths) + pos * len(CLASSES) + classes
        if len(files) * width <= 4 * len(places):
            n = np.bincount(places)
            places = np.flatnonzero(n)
            n = n[places]
        else:
            places, n = np.unique(places, return_counts=True)
        width = max(width, 1)
        yield pa.RecordBatch.from_arrays([pa.array(files[places // width]), pa.array(places % width), pa.array(n)], ["file_id", "place", "n"])


def position_profile(lines: DataFrame) -> DataFrame:
    """file_id, pos, cls and share: the share of a file's lines with class
    ``cls`` at 0-based position ``pos``."""
    data = F.col("data")
    single_bytes = F.when(F.octet_length(data) == F.char_length(data), data).otherwise(class_string(data))
    texts = lines.where(F.col("file_id").isNotNull()).select("file_id", F.coalesce(single_bytes, F.lit("")).alias("data"))
    places = texts.mapInArrow(_count_places, "file_id long, place long, n long")
    counts = places.groupBy("file_id", "place").agg(F.sum("n").alias("n"))
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    cls = F.element_at(F.array(*map(F.lit, CLASSES)), (F.col("place") % len(CLASSES) + 1).cast("int"))
    return counts.join(per_file, "file_id").select(
        "file_id", F.floor(F.col("place") / len(CLASSES)).cast("int").alias("pos"), cls.alias("cls"), (F.col("n") / F.col("n_lines")).alias("share")
    )


def profile_vectors(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``files`` with a feature vector of each one's position profile, one
    element per (slot of positions, class); absent pairs are 0, and so is all
    of a file without lines."""
    far = SINGLE_POSITIONS + F.floor(4 * F.log2(F.col("pos") / SINGLE_POSITIONS))
    slot = F.when(F.col("pos") < SINGLE_POSITIONS, F.col("pos")).otherwise(far)
    cls_index = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("cls")) - 1
    keyed = position_profile(lines).groupBy("file_id", (slot * len(CLASSES) + cls_index).cast("int").alias("k")).agg(
        F.avg("share").alias("share")
    )
    # At most SLOTS * len(CLASSES) entries per file: a bounded group.
    per_file = keyed.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct("k", "share"))).alias("m"))
    elements = F.sequence(F.lit(0), F.lit(SLOTS * len(CLASSES) - 1))
    dense = F.transform(elements, lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    return files.join(per_file, "file_id", "left").select(*files.columns, array_to_vector(dense).alias("features"))


def held_out(file_id: Column) -> Column:
    """The fifth of labelled files kept out of training to measure accuracy."""
    return F.pmod(file_id, F.lit(5)) == F.lit(0)


def train_layout_model(labelled: DataFrame) -> PipelineModel:
    """Index layout_ids as labels and fit a multinomial logistic regression
    from profile vectors to them."""
    indexer = StringIndexer(inputCol="layout_key", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=60, regParam=0.001
    )
    return Pipeline(stages=[indexer, lr]).fit(labelled)


def score_files(model: PipelineModel, files: DataFrame) -> DataFrame:
    """file_id, predicted_layout_id and confidence (the top probability)."""
    labels = model.stages[0].labels
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_key", labels=labels)
    scored = decoded.transform(model.stages[1].transform(files))
    return scored.select(
        "*",
        F.col("predicted_key").cast("bigint").alias("predicted_layout_id"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def layout_predictions(tables: FeedTables, hold_out: bool = False) -> tuple[DataFrame, DataFrame]:
    """Predictions for undeclared files, and for the held-out fifth of the
    labelled files (with their declared layout_id, to measure accuracy).

    With ``hold_out`` the model is trained without that fifth, so the second
    frame measures accuracy on files it never saw; otherwise it learns from
    every labelled file. Only the text of each file's lines is used, never
    its name or sender.
    """
    vectors = profile_vectors(tables.files.select("file_id", "layout_id"), tables.lines)
    # One row per file: written once to the checkpoint folder so that the
    # label indexing, every training pass and the scoring read these
    # vectors instead of exploding every line again.
    data = vectors.checkpoint(eager=True)
    labelled = data.where(F.col("layout_id").isNotNull()).withColumn(
        "layout_key", F.col("layout_id").cast("string")
    )
    training = labelled.where(~held_out(F.col("file_id"))) if hold_out else labelled
    model = train_layout_model(training)
    unknown = score_files(model, data.where(F.col("layout_id").isNull())).select(
        "file_id", "predicted_layout_id", F.col("confidence").cast("double")
    )
    check = score_files(model, labelled.where(held_out(F.col("file_id")))).select(
        "file_id", "layout_id", "predicted_layout_id", "confidence"
    )
    return unknown, check


def identify_file_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted layout and confidence for every file that declares none,
    from a model trained on every file whose layout is declared."""
    unknown, _ = layout_predictions(FeedTables(spark, tables_dir))
    return unknown


def propose_fields(profile: DataFrame) -> DataFrame:
    """Cut each file's position profile into fields.

    A position's dominant class is the class most of the file's lines hold
    there, the greatest on a tie. A new field starts where the dominant class changes from space or
    other to digit or letter, or between digit and letter runs. Windows run
    per file over the positions of its longest line.
    """
    dominant = profile.groupBy("file_id", "pos").agg(
        F.max_by("cls", F.struct("share", "cls")).alias("cls"), F.max("share").alias("share"),
        F.sum(F.when(F.col("cls") == F.lit("9"), F.col("share")).otherwise(0.0)).alias("digits"),
        F.sum(F.when(F.col("cls") == F.lit("."), F.col("share")).otherwise(0.0)).alias("other"),
    )
    by_pos = Window.partitionBy("file_id").orderBy("pos")
    prev = F.lag("cls").over(by_pos)
    starts = (
        prev.isNull()
        | ((prev == F.lit(" ")) & F.col("cls").isin("9", "A"))
        | ((prev == F.lit("9")) & (F.col("cls") == F.lit("A")))
        | ((prev == F.lit("A")) & (F.col("cls") == F.lit("9")))
    )
    numbered = dominant.withColumn("field_no", F.sum(F.when(starts, 1).otherwise(0)).over(by_pos))
    fields = numbered.groupBy("file_id", "field_no").agg(
        F.min("pos").alias("begin"),
        (F.max("pos") + 1).alias("end"),
        F.avg("digits").alias("digit_share"),
        F.avg("other").alias("other_share"),
    )
    width = F.col("end") - F.col("begin")
    type_ = (
        F.when((width.between(8, 10)) & (F.col("digit_share") > 0.6) & (F.col("other_share") > 0.1), F.lit("date"))
        .when(F.col("digit_share") > 0.5, F.lit("numeric"))
        .otherwise(F.lit("string"))
    )
    return fields.select(
        "file_id", F.col("field_no").cast("int"), F.col("begin").cast("int"), F.col("end").cast("int"),
        type_.alias("type"),
    )


def infer_layout_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed field boundaries and types for every file declaring no
    layout: file_id, field_no, begin, end, type."""
    tables = FeedTables(spark, tables_dir)
    undeclared = tables.files.where(F.col("layout_id").isNull()).select("file_id")
    lines = tables.lines.join(undeclared, "file_id", "left_semi")
    return propose_fields(position_profile(lines))
