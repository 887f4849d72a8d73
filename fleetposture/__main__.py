import sys

from fleetposture.cli import main

sys.exit(main())
