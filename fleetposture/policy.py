"""Compliance rule constants and site-configurable policy settings."""

from collections.abc import Collection
from dataclasses import dataclass, replace

# Product name keywords that identify antivirus software.
ANTIVIRUS_SIGNATURES = (
    "crowdstrike",
    "defender",
    "norton",
    "mcafee",
    "symantec",
    "bitdefender",
    "kaspersky",
    "malwarebytes",
    "eset",
    "avast",
    "avg",
    "sophos",
    "trend micro",
    "cylance",
    "sentinel one",
    "sentinelone",
    "carbon black",
    "webroot",
)

# Product name keywords that identify a password manager.
PASSWORD_MANAGER_SIGNATURES = (
    "1password",
    "lastpass",
    "bitwarden",
    "dashlane",
    "keepass",
    "roboform",
    "keeper",
    "nordpass",
    "enpass",
)

# Placeholder values (trimmed and lowercased) that firmware reports when no serial number was programmed.
PLACEHOLDER_SERIALS = (
    "to be filled by o.e.m.",
    "system serial number",
    "default string",
    "none",
    "n/a",
    "na",
    "not specified",
    "not applicable",
    "invalid",
    "serial number",
    "chassis serial number",
    "0",
    "00000000",
    "1234567890",
    "unknown",
)

# Automatic update option codes and their descriptions. Only the last installs updates without user action.
UPDATE_OPTIONS = {
    "1": "Disabled",
    "2": "Notify before download",
    "3": "Auto download, notify before install",
    "4": "Auto download and install",
}
AUTOMATIC_UPDATE_OPTION = "4"

# Known enabled and disabled state codes for a registered security product.
ENABLED_PRODUCT_STATES = (266240, 397568, 397584)
DISABLED_PRODUCT_STATES = (262144, 262160, 393216, 393472)

# The product implied by a device's protection sensor ID.
SENSOR_PRODUCT = "Microsoft Defender for Endpoint"

# The default drive for reports with no drive letter.
SYSTEM_DRIVE = "C:"

# Service name substrings that identify the firewall service.
FIREWALL_SERVICE_NAMES = ("mpssvc", "windows firewall")

# OS name substrings that identify each platform, in match order.
PLATFORM_MARKERS = {
    "WINDOWS": ("windows",),
    "MACOS": ("mac", "darwin"),
    "LINUX": ("linux",),
    "ANDROID": ("android",),
}
DEFAULT_PLATFORM = "WINDOWS"

# The employment statuses of people whose devices are reported.
CURRENT_STATUSES = ("CURRENT_EMPLOYEE", "CURRENT_CONTRACTOR")

# The controls that the compliance service monitors. The firewall is reported to it but not monitored.
MONITORED_CONTROLS = (
    "antivirus",
    "auto_update",
    "password_manager",
    "encryption",
    "screen_lock",
)
CONTROLS = (*MONITORED_CONTROLS, "firewall")


@dataclass(frozen=True)
class Policy:
    """Site-specific settings: product signatures, device name prefixes and the email domain."""

    antivirus_signatures: tuple[str, ...] = ANTIVIRUS_SIGNATURES
    password_manager_signatures: tuple[str, ...] = PASSWORD_MANAGER_SIGNATURES
    device_name_prefixes: tuple[str, ...] = ("NW", "GI")
    email_domain: str = "example.com"

    @property
    def signatures(self) -> tuple[str, ...]:
        return self.antivirus_signatures + self.password_manager_signatures

    @property
    def signatures_by_control(self) -> dict[str, tuple[str, ...]]:
        return {
            "antivirus": self.antivirus_signatures,
            "password_manager": self.password_manager_signatures,
        }

    def limited_to(self, controls: Collection[str]) -> "Policy":
        """Return a copy with only the signatures for ``controls``, to avoid unnecessary product name matching."""
        return replace(
            self,
            antivirus_signatures=(
                self.antivirus_signatures if "antivirus" in controls else ()
            ),
            password_manager_signatures=(
                self.password_manager_signatures
                if "password_manager" in controls
                else ()
            ),
        )


DEFAULT_POLICY = Policy()
