"""Write BOM explosions along with the assemblies that could not be exploded."""

from collections.abc import Sequence

from quotewright.plans.bom_explosion import ExplosionResult
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_dataset

BOM_COST_ORDER = ("root_part", "root_rev", "bomlvl", "fparent", "fcomponent")


def write_explosion(
    explosion: ExplosionResult,
    output_dir: str,
    sort_columns: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write rows to ``<output_dir>/components`` and rejected roots to ``<output_dir>/rejected``."""
    write_dataset(
        explosion.rows, join_path(output_dir, "components"), file_format, sort_columns
    )
    write_dataset(explosion.rejected, join_path(output_dir, "rejected"), file_format)
