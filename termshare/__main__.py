"""Run one job from the command line: ``python -m termshare JOB DATA_DIR``."""

import sys

from termshare.jobs import main

raise SystemExit(main([sys.argv[0], *sys.argv[1:]]))
