"""Format patterns and business thresholds shared by the freight jobs."""

from assayer.functions.numbers import Bounds

ACCOUNT_REF_PATTERN = "AC-[0-9]{12}"
ORDER_REF_PATTERN = "FO-[0-9]{12}"
DEPOT_CODE_PATTERN = "D[0-9]{2}"

AMOUNT = Bounds(0, 5000)
PARCEL_WEIGHT = Bounds(0.01, 2500)
TEMPERATURE = Bounds(-30, 60)

SECOND_QUARTER_START = "2024-04-01"
SECOND_HALF_START = "2024-07-01"
