"""Business rules for cleaning, centralized so that a deployment can override them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Map vendor format and lighting values to standard terms. Lighting keys are upper case.
FORMAT_MAPPING = {"Skywalk": "Gantry"}
LIGHTING_MAPPING = {
    "NON LIT": "Unlit",
    "UNLIT": "Unlit",
    "BACK LIT": "Backlit",
    "FRONT LIT": "Frontlit",
    "LED": "Digital",
    "DIGITAL": "Digital",
    "AMBIENT LIT": "Ambilit",
    "AMBIENT": "Ambilit",
    "AMBILIT": "Ambilit",
}


@dataclass(frozen=True)
class CleaningRules:
    """Term mappings and defaults. Sizes are (width, height) in feet; rates are per month."""

    format_terms: Mapping[str, str] = field(default_factory=FORMAT_MAPPING.copy)
    lighting_terms: Mapping[str, str] = field(default_factory=LIGHTING_MAPPING.copy)
    longitude_first: bool = True
    read_crossed_sizes: bool = False
    shelter_format: str = "Bus_Shelter"
    shelter_size: tuple[float, float] = (25.0, 5.0)
    default_size: tuple[float, float] = (20.0, 10.0)
    digital_format: str = "Digital_OOH"
    digital_lighting: str = "Digital"
    digital_plays_per_minute: int = 10
    default_rate: float = 15_000.0
    card_markup: float = 1.10


DEFAULT_RULES = CleaningRules()
