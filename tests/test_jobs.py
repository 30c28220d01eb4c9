"""End-to-end job tests on small inputs: persisted output, crash recovery and idempotency."""

import json

import pytest
from driftmill.ml.forest import ForestClassifier, ForestRegressor
from driftmill.plans.encounters.scoring import score_risk_requests
from driftmill.plans.listings.scoring import score_price_requests
from driftmill.schemas import (
    PENGUIN_RAW_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
)
from tests.small_inputs import (
    cell,
)
from tests.support import make_df, collect_tuples

pytestmark = pytest.mark.side_by_side


def make_listing_poll(poll_id, records, status=200):
    body = {
        "group_number": 1,
        "day": "Monday",
        "batch_number": poll_id,
        "data": records,
    }
    return {"poll_id": poll_id, "http_status": status, "body": json.dumps(body)}


def make_penguins(spark, count):
    data = [(n, "ab"[n % 2], None, *[float(n % 2 * 100 + n)] * 4) for n in range(count)]
    return make_df(
        spark,
        PENGUIN_RAW_SCHEMA,
        [*data, (count, None), (count + 1, "a", None, float("nan"))],
    )


def test_scoring_raises_without_production_model(spark, warehouse):
    for score_fn in (score_price_requests, score_risk_requests):
        with pytest.raises(LookupError, match="has no Production version"):
            score_fn(warehouse, make_df(spark, SCORE_REQUESTS_SCHEMA, []))
