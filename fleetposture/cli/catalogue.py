"""The reports and streaming jobs that the command line offers."""

import inspect
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from fleetposture.errors import FleetPostureError
from fleetposture.mining import baskets, machines, predictions
from fleetposture.plans import (
    diagnostics,
    evidence_pack,
    past_runs,
    register,
    rehearsals,
    replay,
    retention,
    stages,
)
from fleetposture.remote import personnel
from fleetposture.reports import (
    audits,
    compliance,
    data_quality,
    estimates,
    history,
    inventory,
    ownership,
    rule_reviews,
    signals,
    software,
)
from fleetposture.sources import csv_files, previews
from fleetposture.streaming.protection import (
    BothOff,
    DailyAntivirusStates,
    ProtectionLossAlerts,
)
from fleetposture.streaming.register import LiveRegister
from fleetposture.streaming.software import InventoryIngest, SoftwareCatalogue
from fleetposture.streaming.updates import LatestUpdateSetting, ReportingSpells

Report = Callable[..., DataFrame]

STREAM_JOBS = {
    "register": LiveRegister,
    "ingest": InventoryIngest,
    "catalogue": SoftwareCatalogue,
    "update-settings": LatestUpdateSetting,
    "spells": ReportingSpells,
    "antivirus-counts": DailyAntivirusStates,
    "protection-loss": ProtectionLossAlerts,
    "both-off": BothOff,
}

_REPORT_MODULES = (
    audits,
    baskets,
    compliance,
    csv_files,
    data_quality,
    diagnostics,
    estimates,
    evidence_pack,
    history,
    inventory,
    machines,
    ownership,
    past_runs,
    personnel,
    predictions,
    previews,
    register,
    rehearsals,
    replay,
    retention,
    rule_reviews,
    signals,
    software,
    stages,
)


def discover_reports() -> dict[str, Report]:
    """The public functions that need nothing but a session and a source, sorted by name."""

    def needs(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            p.name
            for p in parameters
            if p.default is p.empty and p.kind is not p.VAR_KEYWORD
        ]

    reports = {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and needs(function) == ["spark", "source"]
    }
    return dict(sorted(reports.items()))


def parse_parameters(
    report: Report, assignments: Iterable[tuple[str, str]]
) -> dict[str, object]:
    """Values for a report's parameters, each read from text as the type of its default. Durations are in days."""
    readers = {kind: kind for kind in (str, int, float, Fraction)} | {
        bool: lambda text: {"true": True, "false": False}[text.lower()],
        datetime: _moment,
        timedelta: lambda text: timedelta(days=float(text)),
    }
    parameters = inspect.signature(report).parameters
    values = {}
    for name, text in assignments:
        try:
            values[name] = readers[type(parameters[name].default)](text)
        except (KeyError, ValueError) as error:
            raise FleetPostureError(
                f"{report.__name__} cannot take {name}={text}"
            ) from error
    return values


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
