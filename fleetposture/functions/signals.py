"""Column expressions for the six device security signals.

Each function returns a signal's fields as columns, computed from the ``device__`` columns and the evidence
columns of ``plans.evidence``. ``enabled`` is null only when the evidence is inconclusive.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    size,
    when,
)

from fleetposture.functions.readings import (
    drive_name,
    is_encrypted,
    is_running,
    update_option_label,
    is_auto_update_enabled,
)
from fleetposture.functions.text import is_true, or_empty, strip, whole_number
from fleetposture.policy import SENSOR_PRODUCT


def has_sensor() -> Column:
    return or_empty(strip("device__sense_id")) != ""


def updates_blocked() -> Column:
    return is_true("device__disable_windows_update_access") | is_true(
        "device__do_not_connect_to_wu_locations"
    )


def antivirus() -> dict[str, Column]:
    """Build the antivirus signal: enabled if installed software, a sensor or a registered product is detected.

    A registered product counts even if it is unnamed or disabled.
    """
    sensor_apps = when(has_sensor(), array(lit(SENSOR_PRODUCT))).otherwise(array())
    detected_apps = concat("antivirus_software", sensor_apps, "registered_antivirus")
    return {
        "enabled": size(detected_apps) > 0,
        "apps": array_distinct(array_remove(detected_apps, "")),
    }


def password_manager() -> dict[str, Column]:
    return {"enabled": size("password_managers") > 0, "apps": col("password_managers")}


def auto_update() -> dict[str, Column]:
    """Build the auto-update signal: enabled if the last reported option installs updates and no policy blocks them."""
    blocked = updates_blocked()
    option_column = "windows_update.auoptions0"
    return {
        "enabled": ~blocked & is_auto_update_enabled(option_column),
        "explanation": when(blocked, "Windows Update disabled by policy").otherwise(
            update_option_label(option_column)
        ),
    }


def encryption() -> dict[str, Column]:
    """Build the encryption signal from the last reported drive. All fields are null if no drive was reported."""
    has_report = isnotnull("bitlocker")
    enabled = when(
        has_report,
        is_encrypted("bitlocker.protectionstatus", "bitlocker.encryptionpercentage"),
    )
    return {
        "enabled": enabled,
        "percentage": whole_number("bitlocker.encryptionpercentage"),
        "state": when(enabled, "ENCRYPTED").when(has_report, "DECRYPTED"),
        "drive": when(has_report, drive_name("bitlocker.driveletter")),
    }


def screen_lock() -> dict[str, Column]:
    """Build the screen lock signal: enabled if the screen saver is on and requires a password.

    The delay is passed through as reported.
    """
    has_report = isnotnull("screensaver")
    enabled = when(
        has_report, is_true("screensaver.isenabled") & is_true("screensaver.issecure")
    )
    delay = whole_number("screensaver.waitinterval")
    return {
        "enabled": enabled,
        "explanation": coalesce(
            format_lock_delay(delay),
            when(enabled, "Enabled").when(has_report, "Disabled"),
        ),
        "lock_time": delay,
    }


def format_lock_delay(minutes: Column) -> Column:
    return concat(lit("ScreenLock delay is "), minutes.cast("string"), lit(" minutes"))


def firewall() -> dict[str, Column]:
    """Build the firewall signal: enabled if the device's first reported firewall service is running."""
    return {
        "enabled": is_running("firewall_status"),
        "explanation": col("firewall_status"),
    }


SIGNALS = {
    "antivirus": antivirus,
    "auto_update": auto_update,
    "password_manager": password_manager,
    "encryption": encryption,
    "screen_lock": screen_lock,
    "firewall": firewall,
}
