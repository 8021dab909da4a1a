"""Naive reference implementations that replay the loads sequentially on lists of rows."""

import json
import re
from datetime import date, datetime, time, timezone
from itertools import groupby
from zoneinfo import ZoneInfo

from gridledger.sources.schemas import INDEX_MEASURES
from tests.tables import DAY, HOUR

STOCKHOLM = ZoneInfo("Europe/Stockholm")


def _deduplicate_responses(responses: list[dict]) -> list[dict]:
    return list({response["response_id"]: response for response in responses}.values())


def _local_midnight_utc(day: date) -> datetime:
    return datetime.combine(day, time(), STOCKHOLM).astimezone(timezone.utc)


def _parse_json(body: str | None) -> object:
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def _get_list(document: object, key: str) -> list:
    value = document.get(key) if isinstance(document, dict) else None
    return value if isinstance(value, list) else []


def run_order(response: dict) -> tuple:
    return (
        response["run_at"],
        response["start_date"] or date.min,
        response["end_date"] or date.min,
    )


def _extract_market_rows(response: dict) -> list[dict]:
    rows = [
        {"datetime": timestamp, "price_eur_mwh": price}
        for timestamp, price in filter(None, response.get("points") or [])
    ]
    for timestamp, values in filter(None, response.get("readings") or []):
        for header, mw in zip(response["headers"] or [], values or []):
            if header is not None and mw is not None:
                production_type = " - ".join(level for level in header if level).strip(
                    " "
                )
                rows.append(
                    dict(
                        datetime=timestamp,
                        production_type=production_type,
                        actual_generation_mw=mw,
                    )
                )
    metadata = {
        "bidding_zone": response["bidding_zone"],
        "ingested_at": response["fetched_at"],
    }
    return [row | metadata for row in rows if row["datetime"]]


def replay_market_load(table: list[dict], feed: list[dict]) -> list[dict]:
    for (run_at, start_date, end_date), responses in groupby(
        sorted(_deduplicate_responses(feed), key=run_order), run_order
    ):
        if date.min in (start_date, end_date):
            end = _local_midnight_utc(run_at.astimezone(STOCKHOLM).date())
            start = end - 48 * HOUR
        else:
            start, end = _local_midnight_utc(start_date), _local_midnight_utc(end_date)
        if rows := [
            row for response in responses for row in _extract_market_rows(response)
        ]:
            table = [row for row in table if not start <= row["datetime"] < end] + rows
    return table


def replay_daily_rate_load(table: list[dict], feed: list[dict]) -> list[dict]:
    daily_responses = [
        response
        for response in _deduplicate_responses(feed)
        if response["endpoint"] == "latest"
    ]
    for response in sorted(
        daily_responses, key=lambda r: (r["fetched_at"], r["response_id"])
    ):
        day = response["fetched_at"].astimezone(STOCKHOLM).date() - DAY
        pair = {"base": response["base"], "quote": response["quote"]}
        table = [row for row in table if row != {**row, **pair, "rate_date": day}]
        record = _parse_json(response["body"])
        if isinstance(record, dict) and record == {**record, **pair, "date": str(day)}:
            rate = record["rate"] if type(record["rate"]) in (int, float) else None
            table.append(
                dict(pair, rate_date=day, rate=rate, ingested_at=response["fetched_at"])
            )
    return table


def _parse_number(value: object) -> float | None:
    is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(value))
    return float(value) if is_decimal else None


def replay_index_load(table: list[dict], feed: list[dict]) -> list[dict]:
    for published_at in sorted({response["published_at"] for response in feed}):
        rows = [
            {
                **dict(
                    zip(("nace_code", "period"), _get_list(record, "key") + [None] * 2)
                ),
                **dict(
                    zip(
                        INDEX_MEASURES,
                        map(_parse_number, _get_list(record, "values") + [None] * 6),
                    )
                ),
                "ingested_at": response["fetched_at"],
            }
            for response in _deduplicate_responses(feed)
            if response["published_at"] == published_at
            for record in _get_list(_parse_json(response["body"]), "data")
        ]
        periods = {row["period"] for row in rows} - {None}
        table = [row for row in table if row["period"] not in periods] + rows
    return table
