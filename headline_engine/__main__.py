import sys

from headline_engine.cli import main

sys.exit(main())
