"""The three-part processing tariff that prices each transaction.

cost = base (by type) + amount band + operation surcharge; with the standard fees it lies in [1.5, 8].
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base fee by transaction type: a withdrawal costs 3, anything else (NULL too) 2.
WITHDRAWAL_BASE = 3.0
OTHER_BASE = 2.0

# Amount bands: (inclusive upper limit, fee); above the last limit, or NULL, costs 3.
AMOUNT_BANDS = [(1000, 0.5), (10000, 1.0), (50000, 2.0)]
AMOUNT_TOP_FEE = 3.0

# Surcharge by exact operation label; any other label, or NULL, costs 0.
OPERATION_FEES = {
    "Withdrawal in cash": 1.0,
    "Remittance to Another Bank": 2.0,
    "Interest Credit": -1.0,
    "Electronic funds transfer (EFT)": 0.5,
    "Credit in cash": 1.0,
    "Credit card withdrawal": 2.0,
}


@dataclass(frozen=True)
class Tariff:
    """The fees of one tariff; ``amount_bands`` rise, and amounts above the last pay ``amount_top``."""

    withdrawal: float = WITHDRAWAL_BASE
    other: float = OTHER_BASE
    amount_bands: Sequence[tuple[int, float]] = tuple(AMOUNT_BANDS)
    amount_top: float = AMOUNT_TOP_FEE
    operations: Mapping[str, float] = field(default_factory=lambda: dict(OPERATION_FEES))


STANDARD = Tariff()


def _first(fees: Iterable[tuple[Column, float]], otherwise: float) -> Column:
    """The fee of the first condition that holds."""
    return F.coalesce(*(F.when(holds, F.lit(float(fee))) for holds, fee in fees), F.lit(float(otherwise)))


def processing_cost(type_col: Column, amount_col: Column, operation_col: Column, rates: Tariff = STANDARD) -> Column:
    """Total cost; all parts of the standard tariff are multiples of 0.5, so its double sum is exact."""
    base = _first([(type_col == "Withdrawal", rates.withdrawal)], rates.other)
    band = _first(((amount_col <= limit, fee) for limit, fee in rates.amount_bands), rates.amount_top)
    return base + band + _first(((operation_col == label, fee) for label, fee in rates.operations.items()), 0)
