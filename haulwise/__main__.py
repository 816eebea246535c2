import sys

from haulwise.plans.jobs import main

sys.exit(main())
