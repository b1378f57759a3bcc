import sys

from rocznik.cli import main

sys.exit(main(sys.argv[1:]))
