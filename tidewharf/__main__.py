from tidewharf.cli import main

main()
