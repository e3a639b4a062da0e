"""Configurable business rules for the lookback window and cost trimming."""

from dataclasses import dataclass
from datetime import datetime

from quotewright.functions.dates import years_before

# The default reporting date. It is fixed rather than read from the system clock to keep results
# reproducible; the CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2025, 7, 1)

DEFAULT_KEY_COLUMN = "part_number"

# The revision assumed for a requested part when none of its RFQ lines specifies one.
DEFAULT_REVISION = "05"


@dataclass(frozen=True)
class Lookback:
    """A lookback window that starts ``years`` before ``as_of``.

    There is no upper bound, because the ERP contains future-dated jobs and orders.
    """

    as_of: datetime = DEFAULT_AS_OF
    years: int = 5

    def __post_init__(self) -> None:
        if self.years < 0:
            raise ValueError(f"years must not be negative, got {self.years}")

    @property
    def start(self) -> datetime:
        """The start timestamp of the window."""
        return years_before(self.as_of, self.years)

    @property
    def calendar_years(self) -> range:
        """The ``years + 1`` calendar years from ``start`` through ``as_of``."""
        return range(self.start.year, self.as_of.year + 1)


@dataclass(frozen=True)
class TrimRule:
    """The rule for selecting the jobs in a part's trimmed mean cost.

    The ``newest`` jobs are ranked by ascending cost, and ranks ``first_rank`` to ``last_rank`` are
    kept. The ranks are fixed, so a part with few jobs is trimmed only at the low end.
    """

    newest: int = 10
    first_rank: int = 2
    last_rank: int = 9

    def __post_init__(self) -> None:
        if self.newest < 1 or not 1 <= self.first_rank <= self.last_rank:
            raise ValueError(
                f"{self} needs at least one job and 1 <= first_rank <= last_rank"
            )
