from bedpulse.cli import main

main()
