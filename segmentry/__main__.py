import sys

from segmentry.cli import main

sys.exit(main())
