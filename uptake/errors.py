"""Exception raised when a job runs but its data or model fails validation."""

from collections.abc import Sequence


class ChecksFailed(Exception):
    """Raised when data quality checks or release gates fail; `names` lists the failures."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"failed: {', '.join(names)}")
        self.names = list(names)
