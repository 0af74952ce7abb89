"""Error log for unreadable notebooks and audio clips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, isnotnull, lit

from quintet.sources.notebooks import parse_notebooks, get_unreadable_notebooks
from quintet.sources.store import VersionedTable
from quintet.sources.wav import wav_error


def log_unreadable_files(
    repo_files: DataFrame, audio_clips: DataFrame, out_dir: str
) -> DataFrame:
    """Append every unreadable input to ``error_log`` with the run timestamp, and return the appended rows."""
    notebook_errors = get_unreadable_notebooks(parse_notebooks(repo_files)).select(
        lit("repo_files").alias("source_table"), "*"
    )
    audio_errors = audio_clips.select(
        lit("audio_clips").alias("source_table"),
        "file_path",
        lit("bad_audio").alias("problem"),
        wav_error("wav_bytes").alias("detail"),
    ).filter(isnotnull("detail"))
    entries = notebook_errors.unionByName(audio_errors).withColumn(
        "logged_at", current_timestamp()
    )
    return (
        VersionedTable(repo_files.sparkSession, f"{out_dir}/error_log")
        .append(entries)
        .drop("logged_at")
    )
