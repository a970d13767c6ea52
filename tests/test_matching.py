"""Tests for lap-to-tyre and car-to-driver matching, and driver and circuit entity resolution."""

from pitwall.matching import queries
from tests import landed
from tests.support import rows_of


def test_lap_matches_first_stint_containing_it(spark, folder_of):
    stints = landed.stints(
        1,
        (4, 5, 9, "hard", 3),
        (4, 1, 5, "soft"),
        (4, 11, None, "wet", 0),
        (4, 12, 12, " ", 0),
        (4, 12, 13, "medium", None),
        (None, 1, 99, "soft", 0),
    )
    laps = landed.laps(
        1, *((4, lap, 90) for lap in (1, 5, 10, 11, 12, 13)), (None, 14, 90)
    )
    matched_df = queries.lap_compounds(spark, folder_of(feed_responses=[stints, laps]))
    assert rows_of(matched_df, "lap_number", "stint_pos", "compound", "fresh_tyre") == [
        (1, 1, "SOFT", 1),
        (5, 0, "HARD", 0),
        (10, None, None, 0),
        (11, None, None, 0),
        (12, 3, None, 1),
        (13, 4, "MEDIUM", 0),
        (14, None, None, 0),
    ]


def test_cars_match_by_driver_code_or_fall_back_to_first_seen_number(spark, folder_of):
    data_dir = folder_of(
        drivers=[
            (8, 1, "ann_the_second", "ANN"),
            (7, 1, "ann", "ANN"),
            (9, 1, "timing_30", "OLD"),
            (1, 2, "in_another_series", "NEW"),
        ],
        feed_responses=[
            landed.make_roster_response(
                1, (10, "NEW"), (10, "ANN"), (20, "ann"), (30, None), (None, "XYZ")
            ),
            landed.make_roster_response(2, (40, "NEW"), (50, None)),
        ],
    )
    cars_df = queries.resolve_drivers(spark, data_dir)
    assert rows_of(
        cars_df, "driver_number", "api_driver_id", "driver_id", "matched_by"
    ) == [
        (10, "ann", 7, "code"),
        (20, "timing_20", None, "new"),
        (30, "timing_30", 9, "number"),
        (40, "timing_10", None, "new"),
        (50, "timing_50", None, "new"),
    ]


def test_identities_link_transitively_across_series_except_via_fallback_keys_or_nulls(
    spark, folder_of
):
    drivers = [
        (1, 1, "timing_4", "ANN", None, "LÉE"),
        (2, 1, "ann", "ANN", None, "Lée"),
        (3, 2, "ann", "LEE", None, "Lee"),
        (4, 2, "timing_9", "LEE", None, "lee"),
        (5, 2, "timing_4", "ANN", None, "Lée"),
        (6, 1, "bob", None, None, "Roe"),
        (7, 1, "rob", None, None, "Roe"),
    ]
    assert rows_of(queries.driver_identities(spark, folder_of(drivers=drivers))) == [
        *((driver_id, 1, 4, 2) for driver_id in (1, 2, 3, 4)),
        *((driver_id, driver_id, 1, 1) for driver_id in (5, 6, 7)),
    ]


def test_circuits_cluster_by_distance_or_by_name_when_coordinates_are_missing(
    spark, folder_of
):
    circuits = [
        (1, "Lake Park", 5.0, None),
        (2, "Lake Park Ring", 10.0, 10.0),
        (3, "Short Course", 10.008, 10.0),
        (4, "Lake Parkway", 10.018, 10.0),
        (5, "Short", 40.0, 40.0),
        (6, "lake"),
    ]
    assert rows_of(queries.circuit_sites(spark, folder_of(circuits=circuits))) == [
        *((circuit_id, 1, 3, 10.0, 10.0) for circuit_id in (1, 2, 3)),
        (4, 4, 1, 10.018, 10.0),
        (5, 5, 1, 40.0, 40.0),
        (6, 6, 1, None, None),
    ]
