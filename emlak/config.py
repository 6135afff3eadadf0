"""Constants of the listing jobs, gathered in one place.

Every value here is a business rule of the cleaning, training or quoting jobs.
The defaults of the operator functions point at these names, so a caller can
override a rule per call without editing the library.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of a raw listing capture, in table order.
RAW_COLUMNS = (
    "_id", "m2", "oda", "il", "ilce", "fiyat",
    "binaYasi", "metreKare", "ilan_tarihi", "scraped_at",
)
# Free-text columns that cleaning trims.
TEXT_COLUMNS = ("oda", "il", "ilce")
# Place-name columns that cleaning lower-cases (the layout keeps its case).
PLACE_COLUMNS = ("il", "ilce")
# The clean table, in its fixed order, and the same table with the price as label.
CLEAN_COLUMNS = ("m2", "oda", "il", "ilce", "fiyat")
LABELLED_COLUMNS = ("m2", "oda", "il", "ilce", "label")
# The three categorical model inputs, in feature-vector order.
CATEGORY_COLUMNS = ("oda", "il", "ilce")

# Layout merge: each merged layout and the raw spellings mapped onto it
# (exact, case-sensitive match after trimming). Other spellings pass through.
ROOM_MERGE = {
    "1+1": ("1+1", "1.5+1"),
    "2+1": ("2+1", "2.5+1", "2+2", "2+0"),
    "3+1": ("3+1", "3.5+1"),
    "4+2": ("4+2", "4.5+1", "4+3", "4+4"),
    "5+2": ("5+2", "5+3", "5+4"),
    "6+1": ("6+1", "6+2", "6+3"),
}

# The nine layouts a request form offers, as the form shows them.
FORM_LAYOUTS = ("1+1", "2+1", "3+1", "4+1", "4+2", "5+1", "5+2", "6+1", "Stüdyo")

# Listings priced at or above this bound are dropped (not clamped).
PRICE_BOUND = 2000001
# A district value needs this many clean listings to stay in the training table.
MIN_DISTRICT_SUPPORT = 50
# The district name that means "central district"; it is qualified by province.
CENTRAL_DISTRICT = "merkez"

# Holdout splits: seed, and the train/holdout weights.
SPLIT_SEED = 1234
SPLIT_WEIGHTS = (0.9, 0.1)
# Keyed split: md5 of "<seed>|<_id>", first 8 hex digits, modulo 10000, train below 9000.
KEYED_SPLIT_BUCKETS = 10000
KEYED_SPLIT_TRAIN_BELOW = 9000

# Quotes are truncated toward zero to a multiple of this step, and rendered
# with these words around the number.
QUOTE_STEP = 1000
QUOTE_PREFIX = "Fiyat "
QUOTE_SUFFIX = " TL"

# Validation statuses of a price request, in the order their checks run.
STATUS_OK = "ok"
STATUS_INVALID_AREA = "invalid_area"
STATUS_INVALID_LAYOUT = "invalid_layout"
STATUS_UNKNOWN_PROVINCE = "unknown_province"
STATUS_UNKNOWN_DISTRICT = "unknown_district"


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the listing cleaning job."""

    room_merge: dict = field(default_factory=lambda: dict(ROOM_MERGE))
    price_bound: int = PRICE_BOUND
    min_support: int = MIN_DISTRICT_SUPPORT
    support_key: str = "ilce"
    central_district: str = CENTRAL_DISTRICT


@dataclass(frozen=True)
class ModelConfig:
    """Parameters of the price model: boosted regression trees on scaled, normalised features."""

    max_iter: int = 150
    max_bins: int = 50
    max_depth: int = 5
    step_size: float = 0.1
    subsampling_rate: float = 1.0
    # Spark derives an unset seed from the class name per process; a fixed seed keeps fits repeatable.
    seed: int = -131597770
    # Boosting cuts the lineage of its residuals every this many trees when a checkpoint folder is set.
    checkpoint_interval: int = 10
    # Partitions of the training rows while boosting. Every partition ships one histogram set
    # (features x bins x nodes) per tree level. None gives one partition per 18,000 rows.
    boost_partitions: int | None = None

    def key(self) -> str:
        return (
            f"it{self.max_iter}-bins{self.max_bins}-d{self.max_depth}-"
            f"s{self.step_size}-sub{self.subsampling_rate}-seed{self.seed}"
            + (f"-p{self.boost_partitions}" if self.boost_partitions else "")
        )


# Tuning: the share of the training rows that validates, and the settings to compare.
VALIDATION_SHARE = 0.1
TUNING_SETTINGS = (
    ModelConfig(),
    ModelConfig(max_iter=60, step_size=0.2),
    ModelConfig(max_iter=60, max_depth=4, step_size=0.3),
)
