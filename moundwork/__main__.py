import sys

from moundwork.cli import main

sys.exit(main())
