import sys

from dimflow.cli import main

sys.exit(main())
