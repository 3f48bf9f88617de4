"""Output locations, rate limits and trigger settings for jobs."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberlog.plans.lineage import scratch_path


@dataclass
class SideStream:
    """An auxiliary stream that starts and stops with the workspace's next job and is given that job's name."""

    start: Callable[[str], StreamingQuery]
    query: StreamingQuery | None = None


@dataclass(frozen=True)
class Workspace:
    """The run settings of a job. Running a job again in the same workspace resumes it.

    Attributes:
        output_dir: The root directory for published topics and tables, each under its own name.
        state_dir: The root directory for stream checkpoints and other state kept between batches.
        files_per_batch: The maximum number of input files per micro-batch; unlimited if unset.
        run_seconds: How long streams keep running (`math.inf` for a service).
            If unset, they process the available input and stop.
        jdbc_url: The database for relational tables; if unset, they are stored under `output_dir`.
        poll_seconds: The trigger interval between micro-batches when `run_seconds` is set.
        side_streams: Auxiliary streams that sources need running alongside their jobs; not a setting.
    """

    output_dir: str
    state_dir: str
    files_per_batch: int | None = None
    run_seconds: float | None = None
    jdbc_url: str | None = field(default=None, repr=False)
    poll_seconds: float = 1
    side_streams: list[SideStream] = field(
        default_factory=list, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace in the cluster's checkpoint directory for a one-off run."""
        root = scratch_path(spark)
        return cls(f"{root}/output", f"{root}/state")

    @property
    def database(self) -> str:
        """The location of relational tables: a JDBC URL or a directory."""
        return self.jdbc_url or self.output("tables")

    def output(self, name: str) -> str:
        """Return the path of a published topic or table."""
        return f"{self.output_dir}/{name}"

    def rejects(self, job: str) -> str:
        """Return the path for a job's rejected input records."""
        return f"{self.output_dir}/rejects/{job}"

    def state(self, job: str, name: str) -> str:
        """Return the path of a named part of a job's state."""
        return f"{self.state_dir}/{job}/{name}"
