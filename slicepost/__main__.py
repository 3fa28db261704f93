from slicepost.cli import main

main()
