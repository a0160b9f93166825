"""Business rules for trust scoring: thresholds, weights and status bands."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Text: three-word shingles, a 64-value MinHash signature in 16 LSH bands, and the near-duplicate similarity threshold.
SHINGLE_WORDS = 3
SIGNATURE_SIZE = 64
SIGNATURE_BANDS = 16
MIN_TEXT_SIMILARITY = 0.6

# Photos: maximum Hamming distance at which two 64-bit perceptual hashes count as the same photo.
MAX_PHOTO_DISTANCE = 6

# Velocity: this many listings within the window count as a burst; listings expire from state after the retention period.
VELOCITY_LISTINGS = 10
VELOCITY_WINDOW_SECONDS = 600
VELOCITY_RETENTION_SECONDS = 3600

# Churn: this many price edits within one window trigger the flag.
CHURN_EDITS = 4
CHURN_WINDOW_SECONDS = 3600

# Prices: the normal range of price / median, and the window size and minimum sample size of the rolling median.
LOW_PRICE_RATIO = 0.4
HIGH_PRICE_RATIO = 3.0
PRICE_HISTORY_SIZE = 200
MIN_PRICE_HISTORY_SIZE = 20
BENCHMARKED_CATEGORY = "property"

# Weight of each flag in the score, in the order in which a risk record lists its flags.
FLAG_WEIGHTS = {
    "near_duplicate": 0.6,
    "duplicate_image": 0.4,
    "seller_velocity": 0.35,
    "price_churn": 0.2,
    "price_anomaly_low": 0.45,
    "price_anomaly_high": 0.25,
    "shared_phone": 0.25,
}
FLAGS = tuple(FLAG_WEIGHTS)
DUPLICATE_FLAGS = ("near_duplicate", "duplicate_image")
PRICE_FLAGS = ("price_anomaly_low", "price_anomaly_high")

# Ties that round down when a score is rounded to three decimal places; all other scores round half up.
SCORES_ROUNDED_DOWN = (0.5125, 0.5875, 0.6425, 0.7525, 0.7855)

# Minimum scores for the WATCH and REVIEW statuses.
WATCH_SCORE = 0.3
REVIEW_SCORE = 0.6
STATUSES = ("OK", "WATCH", "REVIEW")


@dataclass(frozen=True)
class Limits:
    """Per-job overrides for the scoring rules. Flags omitted from `flag_weights` keep their default weight."""

    min_text_similarity: float = MIN_TEXT_SIMILARITY
    max_photo_distance: int = MAX_PHOTO_DISTANCE
    velocity_listings: int = VELOCITY_LISTINGS
    velocity_window_seconds: int = VELOCITY_WINDOW_SECONDS
    velocity_memory_seconds: int = VELOCITY_RETENTION_SECONDS
    churn_edits: int = CHURN_EDITS
    churn_window_seconds: int = CHURN_WINDOW_SECONDS
    low_price_ratio: float = LOW_PRICE_RATIO
    high_price_ratio: float = HIGH_PRICE_RATIO
    price_history: int = PRICE_HISTORY_SIZE
    min_price_history: int = MIN_PRICE_HISTORY_SIZE
    flag_weights: Mapping[str, float] = field(default_factory=dict)
    watch_score: float = WATCH_SCORE
    review_score: float = REVIEW_SCORE

    def __post_init__(self):
        constraints = {
            "0 < min_text_similarity <= 1": 0 < self.min_text_similarity <= 1,
            "0 < max_photo_distance < 16": 0 < self.max_photo_distance < 16,
            "0 < velocity_window_seconds < velocity_memory_seconds": (
                0 < self.velocity_window_seconds < self.velocity_memory_seconds
            ),
            "0 < churn_window_seconds": 0 < self.churn_window_seconds,
            "low_price_ratio <= high_price_ratio": self.low_price_ratio
            <= self.high_price_ratio,
            "0 < min_price_history <= price_history": 0
            < self.min_price_history
            <= self.price_history,
            "known flags with weights from 0 to 1": all(
                flag in FLAGS and 0 <= weight <= 1
                for flag, weight in self.flag_weights.items()
            ),
            "watch_score <= review_score": self.watch_score <= self.review_score,
        }
        if violations := [
            constraint
            for constraint, is_satisfied in constraints.items()
            if not is_satisfied
        ]:
            raise ValueError(f"limits need {'; '.join(violations)}")

    @property
    def weights(self) -> dict[str, float]:
        """The default flag weights with any overrides applied."""
        return FLAG_WEIGHTS | dict(self.flag_weights)
