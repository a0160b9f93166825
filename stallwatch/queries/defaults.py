"""Default timestamps and auth token for the predefined queries."""

from datetime import datetime

EXPORTED_AT = datetime(2025, 3, 1)
WAREHOUSE_AS_OF = datetime(2025, 4, 1)
REFRESH_AS_OF = datetime(2025, 4, 5)
LIVE_AS_OF = datetime(2025, 4, 2, 12)
DASHBOARD_START = datetime(2025, 2, 1)
DASHBOARD_END = datetime(2025, 3, 1)

PRICE_TRAIN_CUTOFF = datetime(2025, 2, 15)
LEAD_TRAIN_CUTOFF = datetime(2025, 2, 8)
LEAD_TEST_CUTOFF = datetime(2025, 2, 22)

DEMO_TOKEN = "demo-token"
