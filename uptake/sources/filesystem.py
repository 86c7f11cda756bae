"""Directory listing and marker file helpers, using the Hadoop FileSystem Spark uses for a path."""

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_complete_write(spark: SparkSession, path: str) -> None:
    """Raise if an interrupted or failed write left this folder, which Spark would read as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path) or fs.exists(hadoop_path.suffix("/_SUCCESS")):
        return
    is_being_written = fs.exists(hadoop_path.suffix("/_temporary"))
    if is_being_written or not fs.globStatus(hadoop_path.suffix("/[!_.]*")):
        raise OSError(
            f"{path} is only partly written; run the job that writes it again"
        )


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in `folder`, excluding hidden ones that Spark's readers skip."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """List the names of the subfolders of `parent` that contain a file named `marker`."""
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*/{marker}")
    matches = fs.globStatus(pattern) or []
    return [status.getPath().getParent().getName() for status in matches]


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files, including empty ones, without fetching their paths."""
    return len(rows._jdf.inputFiles())


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent folders as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not exist. Creates missing parent folders."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolder:
    """A new folder created by the current run, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _get_fs_and_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._filesystem.delete(self._location, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    # PySpark has no file API of its own, so this goes through the JVM's Hadoop client.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
