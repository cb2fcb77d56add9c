"""Options that control the values and columns of a feature build."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.arithmetic import OnZero
from riskloom.operators.encoding import Indicator, fit_indicators


@dataclass(frozen=True)
class FeatureOptions:
    """Options shared by all feature blocks.

    Attributes:
        on_zero: Result of a division by zero: "null", or "inf" for infinity with the sign of the numerator.
        category_shares: Whether to build a share feature for each value of a history table's string columns.
        max_indicators: Fail if a table's string columns have more distinct values than this, as each becomes a column.
    """

    on_zero: OnZero = "null"
    category_shares: bool = True
    max_indicators: int | None = None

    def indicators(
        self,
        history_df: DataFrame,
        columns: Sequence[str],
        taken: Iterable[str] = (),
        null_category: bool = False,
    ) -> list[Indicator]:
        """Fit the one-hot indicators used to compute a history table's category shares."""
        columns_to_encode = columns if self.category_shares else ()
        return fit_indicators(
            history_df, columns_to_encode, taken, null_category, self.max_indicators
        )
