import sys

from cryoledger.cli import main

sys.exit(main())
