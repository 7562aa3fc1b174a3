import sys

from shelfmargin.cli import main

sys.exit(main())
