from squallcast.cli import main

main()
