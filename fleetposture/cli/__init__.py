"""The command line: ``python -m fleetposture --help``."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from fleetposture.cli.arguments import build_parser
from fleetposture.errors import FleetPostureError
from fleetposture.session import build_session
from fleetposture.site_config import SiteConfig

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetposture").setLevel(
        logging.DEBUG if arguments.debug else logging.INFO
    )
    try:
        site = SiteConfig.load(arguments.config) if arguments.config else SiteConfig()
        site = replace(site, folder=arguments.folder or site.folder)
        log.debug("Settings: %s", site)
        arguments.run(arguments, site, site.warehouse(build_session(arguments.master)))
    except FleetPostureError as error:
        log.error("%s", error)
        return 1
    return 0
