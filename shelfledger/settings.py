"""Deployment-specific settings for the price tracker."""

from dataclasses import dataclass

OWN = "own"
COMPETITOR = "competitor"
HISTORY_DAYS = 90


@dataclass(frozen=True)
class Defaults:
    """Default values for columns omitted from the input."""

    brand: str = "Ulmorra"
    category: str = "Skincare"
    type: str = OWN
    retailer: str = "Varnwick"
    currency: str = "GBP"


DEFAULTS = Defaults()
