from aeromart.cli import main

main()
