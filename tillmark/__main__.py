import sys

from tillmark.cli import main

sys.exit(main())
