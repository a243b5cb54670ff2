"""No-arbitrage relationships between spot, futures and options prices."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from tickwarden.functions.clock import time_to_expiry


@dataclass(frozen=True)
class ParityModel:
    """Cost of carry and put-call parity, with tolerances that scale with volatility.

    The expressions read the columns ``spot_close``, ``near_close``, ``vix_close``, ``strike``,
    ``synthetic`` (call close minus put close) and those from ``time_terms``, as needed.

    Attributes:
        interest_rate: the annual risk-free rate.
        carry_rate: the interest rate minus a dividend yield of 1.2 percent.
        calm_vix: the baseline VIX level at which the tolerances apply unscaled.
        carry_tolerance: the allowed deviation of futures from the spot-implied forward, in points.
        option_tolerance: the allowed deviation from put-call parity, in points.
        tight_share: the fraction of the carry limit within which spot and futures agree closely.
        spot_damping, futures_damping: scale factors on the two parity errors before options are
            flagged. Illiquid strikes routinely lag the underlying, so only large errors count.
        match_expiry: whether a call is paired only with puts of the same expiry.
    """

    interest_rate: float = 0.065
    carry_rate: float = 0.053
    calm_vix: float = 15.0
    carry_tolerance: float = 20.0
    option_tolerance: float = 50.0
    tight_share: float = 0.1
    spot_damping: float = 0.2
    futures_damping: float = 0.14
    match_expiry: bool = True

    def time_terms(self, expiry_col: str) -> dict[str, Column]:
        """Return the columns that depend only on the time from ``ts`` to expiry.

        These are ``t_years``, the cost-of-carry ``growth`` factor and the ``discount`` factor.
        """
        years = time_to_expiry(col("ts"), col(expiry_col))
        return {
            "t_years": years,
            "growth": exp(self.carry_rate * years),
            "discount": exp(-self.interest_rate * years),
        }

    def forward(self) -> Column:
        """Return the forward price implied by spot and the cost of carry."""
        return expr("spot_close * growth")

    def fair_synthetic(self, forward: Column) -> Column:
        """Return the fair value of a call minus a put at the given forward price."""
        return (forward - col("strike")) * col("discount")

    def spot_futures_error(self) -> Column:
        """Return the futures price minus the spot-implied forward."""
        return col("near_close") - self.forward()

    def futures_options_error(self) -> Column:
        """Return the synthetic future's price minus its futures-implied fair value."""
        return self._parity_error(col("near_close"))

    def spot_options_error(self) -> Column:
        """Return the synthetic future's price minus its spot-implied fair value."""
        return self._parity_error(self.forward())

    def carry_limit(self) -> Column:
        """Return the spot-futures error tolerance, scaled by the current VIX."""
        return self.carry_tolerance * col("vix_close") / self.calm_vix

    def option_limit(self) -> Column:
        """Return the put-call parity error tolerance, scaled by the current VIX."""
        return self.option_tolerance * col("vix_close") / self.calm_vix

    def carry_broken(self) -> Column:
        """Return whether the spot-futures error exceeds its tolerance."""
        return F.abs(self.spot_futures_error()) > self.carry_limit()

    def outvoted_market(self) -> Column:
        """Return ``spot`` or ``futures`` if only that market disagrees with options, else null."""
        futures_error = F.abs(self.futures_options_error())
        spot_error = F.abs(self.spot_options_error())
        limit = self.option_limit()
        return when((spot_error > limit) & (futures_error <= limit), "spot").when(
            (futures_error > limit) & (spot_error <= limit), "futures"
        )

    def carry_tight(self) -> Column:
        """Return whether the spot-futures error is within ``tight_share`` of its tolerance."""
        return F.abs(self.spot_futures_error()) <= self.tight_share * self.carry_limit()

    def options_far_from_spot(self) -> Column:
        """Return whether the damped parity error against spot exceeds the tolerance."""
        return (
            self.spot_damping * F.abs(self.spot_options_error()) > self.option_limit()
        )

    def options_far_from_futures(self) -> Column:
        """Return whether the damped parity error against futures exceeds the tolerance."""
        return (
            self.futures_damping * F.abs(self.futures_options_error())
            > self.option_limit()
        )

    def _parity_error(self, forward: Column) -> Column:
        return col("synthetic") - self.fair_synthetic(forward)


DEFAULT_PARITY_MODEL = ParityModel()
