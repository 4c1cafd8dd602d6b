import sys

from reelframe.cli import main

sys.exit(main())
