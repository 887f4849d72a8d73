"""Synthetic fleet data with deliberately malformed values, skewed towards one device id, account and serial number."""

import csv
import io
import random
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import partial

from tests.fleets import COLUMNS, OFF, ON, UNKNOWN_STATE, at, current

MISSING_VALUES = (None, "", " ", "null")
BLANK_VALUES = (*MISSING_VALUES, "NULL", "nUll", "\t ")
FLAG_VALUES = ("true", "1", " YES ", "T", "false", "0", "y", "2")
VERSIONS = (
    "1.0",
    "1.0.0",
    "9.12",
    "9.2",
    " 09.2\t",
    "10",
    "1.2.3.4",
    "1.2.3.4.5",
    "Unknown",
    "2b",
    "1234567890",
)
OPERATING_SYSTEMS = (
    "Windows 11",
    "Windows 10",
    "Windows server",
    "Windows Server",
    "Darwin",
    "Linux virtual machine",
    "Android (Linux)",
    "Android 14",
    "iOS",
)
PRODUCTS = (
    "AVG Free",
    "avg-tool",
    "AVG_Tool",
    "éavg",
    "\U0001d400avg",
    "Preset Editor",
    "Bitdefender",
    "KeePass 2",
    "KeePassXC",
    "Trend Micro\nAgent",
    'A "quoted", name',
    "Tool 1 (x64)",
    "TOOL 1",
    "Malware Shield",
    "Password Box",
    "Ａpp",
    "\U0001f512 Lock",
    "x" * 2500,
)
CHUNK_COLUMNS = (
    "resource_id",
    "ResourceID",
    "RESOURCEID",
    "product_name_0",
    "publisher_0",
    "__batch",
)


class EdgeCaseFleet(random.Random):
    def tables(self) -> dict[str, list]:
        def text_factory(*values: str | None) -> Callable:
            return partial(self.text, *values)

        state = partial(
            self.pick, ON, ON, 266240, OFF, OFF, 262144, UNKNOWN_STATE, None
        )
        percentage = text_factory("100", "100", "+0100 ", "100.0", "99", "9" * 20)
        service = (
            text_factory("MpsSvc", "The Windows Firewall", "Spooler"),
            text_factory("Does a\njob"),
            text_factory("Auto"),
        )
        inventory_specs = {
            "installed_software": (
                2400,
                self.product,
                text_factory(*VERSIONS),
                text_factory("Maker"),
                text_factory("office", "media"),
            ),
            "windows_update": (
                600,
                text_factory("4", "4", " 4 ", "4.0", "1", "2", "3", "5"),
            ),
            "antivirus_product": (
                400,
                text_factory("Guard", "Guard", "AVG Free"),
                state,
            ),
            "firewall_product": (400, text_factory("Wall", "Gate"), state),
            "bitlocker": (
                500,
                text_factory("1", " 1", "0"),
                percentage,
                text_factory("C:", "C:", "D:"),
            ),
            "screensaver": (
                300,
                text_factory(*FLAG_VALUES),
                text_factory(*FLAG_VALUES),
                text_factory("15", " 05 ", "-1", "x", "1e3", "٣"),
            ),
            "device_services": (
                500,
                *service,
                text_factory("Running", "RUNNING", "Running ", "Stopped"),
            ),
            "network_adapter": (300, self.mac, self.mac),
        }
        shared_account = ("user1", "corp", None, "user1@example.com")
        other_tables = {
            "directory_users": [shared_account, *(self.account() for _ in range(70))],
            "personnel_replies": [
                current("user1"),
                *(self.reply() for _ in range(260)),
            ],
            "devices": [
                (7, "NW7", None, "user1", "corp"),
                *map(self.device, range(180)),
            ],
            "csv_files": [
                *(self.chunk() for _ in range(14)),
                *(self.roster() for _ in range(6)),
            ],
        }
        return {
            name: self.loaded(name, rows) for name, rows in other_tables.items()
        } | {name: self.reports(name, *spec) for name, spec in inventory_specs.items()}

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.85 else self.choice(edge_cases)

    def text(self, *values: str | None) -> str | None:
        return self.mostly(self.choice(values), *BLANK_VALUES)

    def loaded(self, table: str, rows: Iterable[Iterable]) -> list[dict]:
        """Add load metadata. Row numbers start below zero, have gaps, and are not ordered by load time."""
        return [
            {"row_seq": 3 * n - 40, "__loaded_at": at(hours=self.uniform(0, 2000))}
            | dict(zip(COLUMNS[table], row))
            for n, row in enumerate(rows)
        ]

    def reports(
        self, table: str, count: int, *column_factories: Callable
    ) -> list[dict]:
        rows = self.loaded(
            table,
            (
                [
                    factory()
                    for factory in (self.reporter, *column_factories, self.scan_time)
                ]
                for _ in range(count)
            ),
        )
        return rows + self.choices(rows, k=count // 8)

    def reporter(self) -> int | None:
        return self.pick(
            7, self.randrange(160), self.mostly(self.randrange(160), None, -3, 2**62)
        )

    def scan_time(self) -> datetime | None:
        timestamp = at(
            days=self.pick(0, 14, 28, 31, 59, 60, 85),
            minutes=self.pick(0, 0, 0, 0.5, 60, 61, -1),
        )
        return self.mostly(
            timestamp, None, timestamp + timedelta(microseconds=1), at(days=-21000)
        )

    def login(self) -> str | None:
        name = f"user{self.randrange(45)}"
        return self.mostly(
            name,
            name.upper(),
            f" {name}\n",
            name + "é",
            name[1:],
            "\U0001d400" + name[1:],
            *MISSING_VALUES,
        )

    def address(self) -> str | None:
        name = f"user{self.randrange(45)}"
        return self.mostly(
            f"{name}@example.com",
            f"{name.title()}@Example.Com",
            name,
            "a b/c?d@example.com",
            *MISSING_VALUES,
        )

    def machine(self) -> str | None:
        name = f"NW{self.randrange(170)}"
        return self.mostly(name, name.lower(), "gi7", " NW1", "LAB1", *MISSING_VALUES)

    def product(self) -> str | None:
        return self.pick(
            f"Tool {self.randrange(25)}",
            f"Tool {self.randrange(6)}",
            self.text(*PRODUCTS),
        )

    def mac(self) -> str | None:
        suffix = self.randrange(700)
        return self.text(
            "00:00:00:00:00:E0",
            f"02:00:00:00:00:{suffix:X}",
            f"02-00-00-00-00-{suffix:x}",
        )

    def account(self) -> tuple:
        return (
            self.login(),
            self.mostly("corp", " Corp", "lab", None),
            self.mostly(None, "", "nobody", self.address()),
            self.address(),
            self.pick(None, None, self.machine()),
            self.text("Some One"),
            self.text("Claims", "Design", "Unknown"),
        )

    def reply(self) -> tuple:
        email = f"user{self.randrange(45)}@{self.pick('', '', 'sandbox.')}example.com"
        active_status = self.pick("CURRENT_EMPLOYEE", "CURRENT_CONTRACTOR")
        return (
            self.mostly(email, email.upper(), "a b/c?d@example.com"),
            self.pick(
                200,
                200,
                200,
                302,
                self.pick(None, 429, 500, 503),
                self.pick(None, 404, 403, 429),
            ),
            self.pick(None, 0, 7),
            self.mostly(
                active_status, "FORMER_EMPLOYEE", "FORMER", "current_employee", None
            ),
        )

    def device(self, index: int) -> tuple:
        serial = self.pick(f"SN{index}", f" SN{index} ", "CLONE")
        return (
            self.mostly(index, None, 7, index - 1, -3),
            self.machine(),
            self.machine(),
            self.pick("user1", self.login(), self.login()),
            self.mostly("corp", "CORP ", "lab", None, ""),
            *(
                self.mostly(typical, edge_case, None, None)
                for typical, edge_case in ((True, False), (False, True), (0, 1), (0, 1))
            ),
            self.mostly(1, 0, 2, None),
            self.text(*OPERATING_SYSTEMS),
            self.mostly(serial, " Default String ", "0", "clone", *BLANK_VALUES),
            self.text(f"dir-{index // 2}", f"DIR-{index // 3} ", "None"),
            self.text("x64", "arm64"),
            self.text("19045", "22631"),
            self.text("22631.1"),
            self.pick("sensor", *BLANK_VALUES),
            *(self.mostly(None, self.text(*FLAG_VALUES)) for _ in range(2)),
        )

    def chunk(self) -> tuple:
        device_id = partial(self.text, "7", " 8 ", "+9", "7.0", "9" * 20)
        column_factories = {
            name: device_id if name[0] in "rR" else self.product
            for name in self.sample(CHUNK_COLUMNS, 4)
        }
        content = self.csv_text(column_factories, with_header=self.pick(True, False))
        return (
            "software_chunk",
            self.mostly(list(column_factories), None),
            self.mostly(content, ""),
        )

    def roster(self) -> tuple:
        column_factories = {
            **dict.fromkeys(("Netbios_Name0", "netbios_name0"), self.machine),
            **dict.fromkeys(
                (
                    "User_Princiipal_Name0",
                    "User_Principal_Name0",
                    "user_principal_name0",
                ),
                self.address,
            ),
            "user_name0": self.login,
            "windows_nt_domain0": lambda: "corp",
            "": self.product,
        }
        return (
            "roster",
            None,
            self.csv_text(
                dict(self.sample(list(column_factories.items()), 6)), with_header=True
            ),
        )

    def csv_text(
        self, column_factories: dict[str, Callable], *, with_header: bool
    ) -> str:
        """Generate CSV text with blank lines, missing and extra fields, and a repeated header near the end."""
        header = list(column_factories)
        padded_records = (
            [*(factory() or "" for factory in column_factories.values()), "surplus"]
            for _ in range(15)
        )
        records = [
            record[: len(header) + self.mostly(0, -1, 1)] for record in padded_records
        ]
        buffer = io.StringIO()
        line_end = self.pick("\n", "\r\n")
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        writer.writerows(
            [[], *([header] if with_header else []), *records, [], header, records[0]]
        )
        return buffer.getvalue().removesuffix(self.pick("", line_end))
