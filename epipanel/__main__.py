import sys

from epipanel.cli import main

sys.exit(main())
