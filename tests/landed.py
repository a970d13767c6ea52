"""Builders for raw API responses. All names and values are synthetic test data.

Each response gets a later `fetched_at` than those built before it, unless `minute` is set.
"""

import json
from datetime import datetime, timedelta
from itertools import count

SERIES = 1
SEASON = 2024

_ids = count(1)


def make_response(endpoint, body, status=200, minute=None, series=SERIES, **request):
    attempt = _make_attempt(body, status, minute)
    return {**attempt, "series_id": series, "endpoint": endpoint, "request": request}


def race(
    round_,
    date="2024-03-10",
    circuit="Ring",
    lat="1",
    long="2",
    season=SEASON,
    name="Cup",
):
    return {
        "season": str(season),
        "round": str(round_),
        "raceName": name,
        "date": date,
        "Circuit": {"circuitName": circuit, "Location": {"lat": lat, "long": long}},
    }


def make_race_payload(*races):
    return {"MRData": {"RaceTable": {"Races": list(races)}}}


def calendar(*races, season=SEASON, **options):
    return make_response(
        "calendar", make_race_payload(*races), season=season, **options
    )


def make_race_response(round_, lat, long):
    body = make_race_payload(race(round_, lat=lat, long=long))
    return make_response("race", body, season=SEASON, round=round_)


def car(driver_id, position=1, team="blue", code=None, nationality=None):
    return {
        "grid": "2",
        "position": str(position),
        "points": "10",
        "status": "Finished",
        "Driver": {"driverId": driver_id, "code": code, "nationality": nationality},
        "Constructor": {"constructorId": team, "name": team},
    }


def results(round_, *cars, season=SEASON, **options):
    body = make_race_payload({"Results": list(cars)})
    return make_response("results", body, season=season, round=round_, **options)


def meetings(*meeting_keys):
    """Build a meetings response with start dates ascending in `meeting_keys` order."""
    body = [
        {
            "meeting_key": key,
            "date_start": f"2024-03-{day:02}T10:00:00",
            "meeting_name": f"Meeting {key}",
            "circuit_short_name": "Short",
        }
        for day, key in enumerate(meeting_keys, 1)
    ]
    return make_response("meetings", body, season=SEASON)


def sessions(meeting_key, names_by_key):
    body = [
        {"session_key": key, "session_name": name} for key, name in names_by_key.items()
    ]
    return make_response("sessions", body, meeting_key=meeting_key)


def make_roster_response(session_key, *entries):
    """Build a drivers response from (driver number, code) entries."""
    body = [
        {"driver_number": number, "name_acronym": code, "country_code": "XX"}
        for number, code in entries
    ]
    return make_response("drivers", body, session_key=session_key)


def laps(session_key, *entries, **options):
    """Build a laps response from (driver number, lap number, seconds[, pit-out flag]) entries."""
    fields = ("driver_number", "lap_number", "lap_duration", "is_pit_out_lap")
    body = [dict(zip(fields, entry)) for entry in entries]
    return make_response("laps", body, session_key=session_key, **options)


def stints(session_key, *entries):
    """Build a stints response from (driver number, first lap, last lap, compound[, tyre age])."""
    fields = ("driver_number", "lap_start", "lap_end", "compound", "tyre_age_at_start")
    body = [dict(zip(fields, entry)) for entry in entries]
    return make_response("stints", body, session_key=session_key)


def track_weather(session_key, *temperatures):
    body = [{"track_temperature": temperature} for temperature in temperatures]
    return make_response("track_weather", body, session_key=session_key)


def weather(hourly, latitude=1.0, status=200, minute=None):
    """Build a weather response for the race weekend of 10 March 2024."""
    request = {"longitude": 2.0, "start_date": "2024-03-07", "end_date": "2024-03-11"}
    return {
        **_make_attempt({"hourly": hourly}, status, minute),
        "latitude": latitude,
        **request,
    }


def _make_attempt(body, status, minute):
    response_id = next(_ids)
    return {
        "response_id": response_id,
        "fetched_at": datetime(2024, 6, 1) + timedelta(minutes=minute or response_id),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }
