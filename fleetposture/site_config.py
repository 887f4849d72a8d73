"""Site configuration loaded from a TOML file: table locations, policy and compliance service."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from fleetposture.errors import FleetPostureError
from fleetposture.policy import DEFAULT_POLICY, Policy
from fleetposture.remote.service import ComplianceService
from fleetposture.remote.transport import HttpTransport
from fleetposture.sources import Location, Warehouse

# Read the token from the environment to keep it out of the config file and off the command line.
TOKEN_ENV_VAR = "FLEETPOSTURE_API_TOKEN"


@dataclass(frozen=True)
class SiteConfig:
    """Configuration for one site. ``service`` is ``None`` unless both its URL and an API token are set."""

    folder: str | None = None
    tables: Mapping[str, Location] = field(default_factory=dict)
    policy: Policy = DEFAULT_POLICY
    service: ComplianceService | None = None

    @classmethod
    def load(cls, path: str) -> "SiteConfig":
        try:
            with open(path, "rb") as file:
                settings = tomllib.load(file)
            return cls(
                tables={
                    name: Location(**entry)
                    for name, entry in settings.pop("tables", {}).items()
                },
                policy=Policy(**_lists_to_tuples(settings.pop("policy", {}))),
                service=_build_compliance_service(settings.pop("service", {})),
                **settings,
            )
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise FleetPostureError(
                f"Cannot use the settings in {path}: {error}"
            ) from error

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.folder, self.tables, policy=self.policy)


def _lists_to_tuples(settings: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }


def _build_compliance_service(settings: dict[str, Any]) -> ComplianceService | None:
    token = os.environ.get(TOKEN_ENV_VAR, "").strip()
    if not settings or not token:
        return None
    transport_options = {
        name: settings.pop(name)
        for name in ("base_url", "timeout_seconds")
        if name in settings
    }
    return ComplianceService(
        HttpTransport(token=token, **transport_options), **_lists_to_tuples(settings)
    )
