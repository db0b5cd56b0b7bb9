"""Jobs that sync exam scores between wide and long tables. Each update reads stored data, then writes and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfold.operators.constraints import Constraints
from rowfold.operators.mutations import PivotSpec, refresh_long, refresh_wide
from rowfold.operators.ranking import with_row_numbers
from rowfold.operators.reshape import label_by_group_size
from rowfold.sources.datasets import read_table
from rowfold.sources.working_copies import WorkingCopy

# Maps each subject (English, national language, mathematics) to its column in the wide table.
SUBJECT_COLUMNS = {"英語": "score_en", "国語": "score_nl", "数学": "score_mt"}
SUBJECT_PIVOT = PivotSpec(
    keys=["student_id"], category="subject", value="score", columns=SUBJECT_COLUMNS
)
# Japanese labels meaning "combines two" and "combines three or more".
MULTI_SUBJECT_LABELS = ("2つを兼務", "3つ以上を兼務")

LATEST_SCORES_SQL = """
    WITH latest AS (
        SELECT student_id, true AS examined, any_value(score) FILTER (subject = '英語') AS en,
               any_value(score) FILTER (subject = '国語') AS nl, any_value(score) FILTER (subject = '数学') AS mt
        FROM score_rows GROUP BY student_id)
"""


def score_cols_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite every student's score columns from the long table, using null for missing subjects."""
    wide_table, long_table = _open_score_tables(spark, data_dir, out_dir)
    return wide_table.replace(
        refresh_wide(wide_table.read(), long_table.read(), SUBJECT_PIVOT)
    )


SCORE_COLS_REFRESH_SQL = f"""
    {LATEST_SCORES_SQL}
    SELECT student_id, en AS score_en, nl AS score_nl, mt AS score_mt, class_id, seq
    FROM score_cols LEFT JOIN latest USING (student_id)
"""


def score_cols_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the score columns only for students in the long table, using 0 for missing subjects."""
    wide_table, long_table = _open_score_tables(spark, data_dir, out_dir)
    return wide_table.merge(
        SUBJECT_PIVOT.widen(long_table.read(), default=0), SUBJECT_PIVOT.keys
    )


SCORE_COLS_MERGE_SQL = f"""
    {LATEST_SCORES_SQL}
    SELECT student_id, if(examined, ifnull(en, 0), score_en) AS score_en,
           if(examined, ifnull(nl, 0), score_nl) AS score_nl, if(examined, ifnull(mt, 0), score_mt) AS score_mt,
           class_id, seq
    FROM score_cols LEFT JOIN latest USING (student_id)
"""


def score_rows_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite every score in the long table from the wide table, using null for missing scores."""
    wide_table, long_table = _open_score_tables(spark, data_dir, out_dir)
    return long_table.replace(
        refresh_long(long_table.read(), wide_table.read(), SUBJECT_PIVOT)
    )


SCORE_ROWS_REFRESH_SQL = """
    SELECT student_id, subject, [score_en, score_nl, score_mt][list_position(['英語', '国語', '数学'], subject)] AS score
    FROM score_rows LEFT JOIN score_cols USING (student_id)
"""


def score_rows_refresh_default(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite every score in the long table from the wide table, replacing nulls with 0 and enforcing NOT NULL."""
    wide_table, long_table = _open_score_tables(spark, data_dir, out_dir)
    return long_table.replace(
        refresh_long(long_table.read(), wide_table.read(), SUBJECT_PIVOT, default=0),
        Constraints(required=["score"]),
    )


SCORE_ROWS_REFRESH_DEFAULT_SQL = (
    f"SELECT * REPLACE (ifnull(score, 0) AS score) FROM ({SCORE_ROWS_REFRESH_SQL})"
)


def class_seq_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``seq`` with a 1-based row number within each class, ordered by student ID."""
    students = WorkingCopy(spark, data_dir, out_dir, "score_cols")
    return students.replace(
        with_row_numbers(students.read(), ["class_id"], ["student_id"], "seq")
    )


CLASS_SEQ_UPDATE_SQL = """
    SELECT * REPLACE ((rank() OVER (PARTITION BY class_id ORDER BY student_id))::INT AS seq) FROM score_cols
"""


def student_subject_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each student with their subject, or with a subject-count label if they have more than one."""
    scores = read_table(spark, data_dir, "score_rows")
    return label_by_group_size(
        scores, ["student_id"], "subject", MULTI_SUBJECT_LABELS, "label"
    )


STUDENT_SUBJECT_LABEL_SQL = """
    SELECT student_id, [first(subject), '2つを兼務', '3つ以上を兼務'][least(count(*), 3)] AS label
    FROM score_rows GROUP BY student_id
"""


def _open_score_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[WorkingCopy, WorkingCopy]:
    return WorkingCopy(spark, data_dir, out_dir, "score_cols"), WorkingCopy(
        spark, data_dir, out_dir, "score_rows"
    )
