"""Business rules of the risk roll-up and the valuation series, held as data.

Every operator takes a :class:`RiskConfig`; nothing below is hard-coded in the
transforms themselves, so a new pod set, another major or a different report
lag is a configuration change rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class RiskConfig:
    # The three majors reported on their own; every other underlier is an alt.
    majors: tuple[str, ...] = ("BTC", "ETH", "SOL")
    # Index products that report under no asset and never count as alts.
    index_products: tuple[str, ...] = ("BGCI", "GDAM1")
    # Locked underliers of the principal: underlier -> (asset, bucket).
    locked: tuple[tuple[str, str, str], ...] = (
        ("SOL", "SOL", "Locked SOL"),
        ("FTX_SOL", "SOL", "Locked FTX_SOL"),
    )
    # The only book whose positions count.
    crypto_book: str = "Crypto"
    # Label words of the aggregate scopes.
    desk_label: str = "Desk"
    fund_label: str = "Fund"
    # Units of BTC added to the passive beta exposure for mining.
    mining_units: int = 270
    # Distance in days between a report date and its comparison date.
    lag_days: int = 7
    # Valuation workbooks dated before this are not read.
    start_date: date = date(2024, 6, 12)
    # A sample workbook name; its prefix up to the last ' - ' selects workbooks.
    sample_sheet_name: str = "Valuation - (Fund) - 02082024.xlsx"
    # Sheet headers of the two metrics the firm report needs.
    market_value_header: str = "Mkt Val (ex DLOM) T-0 ($)"
    price_header: str = "Reference Price\n($) T-0"
    # Markers delimiting the alt section of a valuation sheet.
    section_start: str = "Total ETH"
    section_stop: str = "Total Other Digital Assets"
    section_skip: tuple[str, ...] = ("Total Other Layer 1s", "Total DeFi")
    # Passive beta tickers carry this suffix; the majors' own are always members.
    passive_suffix: str = "_PB"
    passive_fixed: tuple[str, ...] = ("BTC_PB", "ETH_PB", "SOL_PB")
    # Measures carry this many decimals; sums are exact in decimal arithmetic.
    measure_scale: int = 2
    # Fail the job instead of listing input violations.
    strict: bool = False
    # Rows per block when filling down a file; bounds the rows of one task.
    fill_block_rows: int = 65536

    def with_(self, **changes) -> "RiskConfig":
        return replace(self, **changes)

    @property
    def alt_exclusions(self) -> tuple[str, ...]:
        return self.majors + self.index_products

    @property
    def assets(self) -> tuple[str, ...]:
        return self.majors + ("Alts",)


DEFAULT = RiskConfig()
