"""How a user may know an account: both jobs against SQL, and their sources on small made-up rows."""

import os

import pytest

from encore.operators import catalog
from encore.plans import affinity, evidence_jobs
from tests.conftest import data_root
from tests.oracle import same_rows

JOBS = [
    (evidence_jobs.edge_source_flags, evidence_jobs.EDGE_SOURCE_FLAGS_SQL),
    (evidence_jobs.card_evidence_flags, evidence_jobs.CARD_EVIDENCE_FLAGS_SQL),
    (affinity.affinity_edge_features, affinity.AFFINITY_EDGE_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_equals_sql(spark, job, sql, folder):
    data = os.path.join(data_root(), folder)
    assert same_rows(job(spark, data), sql, data) > 0


def test_local_songs_count_for_every_artist(spark):
    kept = spark.createDataFrame(
        [(1, "10"), (1, "10"), (1, "song.mp3"), (1, "0"), (1, "-1"), (2, None), (2, ""), (3, "11")], "userid long, songid string")
    songs = spark.createDataFrame([("10", "5:a\t6:b"), ("11", "7:c"), ("0", "5:a")], "songid string, artists_info string")
    artists = spark.createDataFrame([(5, 50), (6, 60), (None, 70)], "artistid long, userid long")
    assert sorted(map(tuple, catalog.local_song_creators(kept, songs, artists).collect())) == [(1, 50), (1, 60)]
