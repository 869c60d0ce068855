from lottomart.cli import main

main()
