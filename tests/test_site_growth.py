"""Site size at the end of each crawl, on made-up observations."""

from sitecensus.operators.growth import site_size_over_time
from sitecensus.sources.tables import LISTING_SCHEMA
from test_feed import CRAWLS, obs, t


def test_sizes_follow_the_observations(spark):
    crawls = spark.createDataFrame(
        [
            (1, "s", t(0), t(5), "complete", None, None),
            (2, "s", t(30), None, "stopped", None, None),  # ends with its last observation
            (3, "s", t(100), t(110), "complete", None, None),
            (4, "other", t(0), t(200), "complete", None, None),
            (5, "s", t(300), None, "failed", None, None),
            (6, "empty", t(0), t(1), "complete", None, None),
            (7, "s", t(100), t(110), "complete", None, None),  # ends with crawl 3
        ],
        CRAWLS,
    )
    rows = [
        obs("a", 1, 1, "upsert", "x/a.pdf", 1, size=10),
        obs("a", 1, 1, "upsert", "x/a.pdf", 1, size=10),
        obs("b", 1, 2, "upsert", "x/b.pdf", 2, size=-5),
        obs("c", 1, 6, "upsert", "x/c.pdf", 1, size=7),  # observed after its crawl ended
        obs("a", 2, 31, "upsert", "x/a.pdf", 2, size=100),
        obs("b", 2, 32, "upsert", "x/b.pdf", 1, size=50),  # an older version seen again
        obs("c", 3, 101, "delete", None, 2, size=None),
        obs("a", 3, 110, "delete", None, 3, size=None),
        obs("a", 3, 110, "upsert", "x/a.pdf", 3, size=20),  # a tie: the present file wins
        obs("a", 4, 5, "upsert", "x/a.pdf", 9, size=1000),
        obs("d", 4, 6, "moved", "x/d.pdf", 9, size=1000),
    ]
    got = {r.crawl_id: (r.ended_at, r.files, r.size_bytes) for r in site_size_over_time(spark.createDataFrame(rows, LISTING_SCHEMA), crawls).collect()}
    assert {k: v[1:] for k, v in got.items()} == {
        1: (2, 10), 2: (3, 107), 3: (2, 20), 4: (1, 1000), 5: (None, None), 6: (0, 0), 7: (2, 20),
    }
    assert got[2][0] == got[1][0].replace(day=got[1][0].day + 1, hour=8) and got[5][0] is None
