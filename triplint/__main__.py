from triplint.cli import main

raise SystemExit(main())
