"""Column expressions that identify users and devices.

Each function reads the standard columns of a user or device row. In joined rows, pass ``USER`` or ``DEVICE``
as the column ``prefix``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, replace, when

from fleetposture.functions.text import (
    ColumnOrName,
    contains_any,
    first_non_empty,
    normalize_text,
    non_empty,
    or_empty,
)
from fleetposture.policy import DEFAULT_PLATFORM, PLACEHOLDER_SERIALS, PLATFORM_MARKERS

USER = "user__"
DEVICE = "device__"


def email(prefix: str = "") -> Column:
    """Return the user's first non-empty email address unchanged, or null if it lacks ``@``.

    An invalid first address does not fall back to a valid second one.
    """
    address = first_non_empty(
        *_prefix_fields(prefix, "user_princiipal_name0", "user_principal_name0")
    )
    return when(address.contains("@"), address)


def personnel_id(prefix: str = "") -> Column:
    """Return the user's key in the compliance service."""
    return concat(lit("email:"), email(prefix))


def in_sandbox(address: ColumnOrName, domain: str) -> Column:
    """Replace ``domain`` in ``address`` with its sandbox subdomain. The match is case-sensitive."""
    return replace(address, lit(f"@{domain}"), lit(f"@sandbox.{domain}"))


def account(name: ColumnOrName, domain: ColumnOrName) -> dict[str, Column]:
    """Return the two normalized account join keys. A blank name becomes null so that it never matches."""
    return {
        "account_name": non_empty(normalize_text(name)),
        "account_domain": or_empty(normalize_text(domain)),
    }


def get_device_name(prefix: str = "") -> Column:
    return first_non_empty(*_prefix_fields(prefix, "netbios_name0", "name0"))


def valid_serial(serial: ColumnOrName) -> Column:
    """Return ``serial`` unchanged, or null if it is blank or a placeholder shared by unrelated machines."""
    return when(
        ~normalize_text(serial).isin("", *PLACEHOLDER_SERIALS),
        col(serial) if isinstance(serial, str) else serial,
    )


def platform_name(system: ColumnOrName) -> Column:
    """The first platform with a marker anywhere in ``system``, so ``Linux virtual machine`` counts as MACOS."""
    candidates = (
        when(contains_any(system, markers), platform)
        for platform, markers in PLATFORM_MARKERS.items()
    )
    return coalesce(*candidates, lit(DEFAULT_PLATFORM))


def get_mac_address(prefix: str = "") -> Column:
    """Return the MAC address from a network adapter row. Older agents populate the second column."""
    return first_non_empty(*_prefix_fields(prefix, "macaddress0", "macaddress"))


def get_device_identity(prefix: str = "") -> dict[str, Column]:
    """Return a device's identifying fields. ``external_id`` is its key in the compliance service."""
    serial, aad_device_id, netbios_name, name, cpu_type, os_name, *build_columns = (
        _prefix_fields(
            prefix,
            "serial_number",
            "aad_device_id",
            "netbios_name0",
            "name0",
            "cputype0",
            "operating_system_name_and0",
            "build01",
            "buildext",
        )
    )
    validated_serial = valid_serial(serial)
    return {
        "serial_number": validated_serial,
        "external_id": coalesce(
            validated_serial,
            non_empty(aad_device_id),
            col("resource_id").cast("string"),
        ),
        "alias": coalesce(non_empty(netbios_name), name),
        "model": col(cpu_type),
        "platform_name": platform_name(os_name),
        "platform_version": first_non_empty(*build_columns, default="Unknown"),
    }


def _prefix_fields(prefix: str, *names: str) -> list[str]:
    return [prefix + name for name in names]
